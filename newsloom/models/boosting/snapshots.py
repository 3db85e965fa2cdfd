"""Snapshots of partially trained models, persisted so that an interrupted application can resume training."""

import hashlib
from dataclasses import astuple, dataclass, replace

from newsloom.models.boosting.settings import BoostingSettings
from newsloom.models.forest import Node, Tree
from newsloom.sources.store import Store


@dataclass(frozen=True)
class Snapshots:
    """Incremental snapshots: version ``n`` of ``name`` holds the trees since the previous one, up to iteration ``n``.

    Margins are not saved because one pass over the trees reproduces them exactly. Without a store, nothing is saved.
    """

    store: Store | None
    name: str

    @classmethod
    def of_fit(
        cls, store: Store | None, data_fingerprint: tuple, settings: BoostingSettings
    ) -> "Snapshots":
        """Key snapshots by data and settings, ignoring the iteration count so a longer fit can resume a shorter one."""
        fit_key = repr((data_fingerprint, replace(settings, iterations=1)))
        return cls(
            store, f"snapshots/{hashlib.sha256(fit_key.encode()).hexdigest()[:24]}"
        )

    def load(self, n_iterations: int) -> list[Tree]:
        """Load any trees saved for the first ``n_iterations`` iterations."""
        versions = (
            [n for n in self.store.versions(self.name) if n <= n_iterations]
            if self.store
            else []
        )
        saved_trees = [
            tree
            for version in versions
            for tree in self.store.load(self.name, version).facts["trees"]
        ]
        return [
            Tree(class_code, [Node(*fields) for fields in nodes])
            for class_code, nodes in saved_trees
        ]

    def save(self, n_iterations: int, new_trees: list[Tree]) -> None:
        """Save the trees added since the previous snapshot as version ``n_iterations``."""
        if self.store:
            trees = [
                (class_code, list(map(astuple, nodes)))
                for class_code, nodes in new_trees
            ]
            self.store.publish(self.name, facts={"trees": trees}, number=n_iterations)

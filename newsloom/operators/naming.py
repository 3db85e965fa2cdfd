"""Label each cluster with a theme by passing a sample of its articles to a namer, such as a chat model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_list,
    format_string,
    lit,
    replace,
    sort_array,
    struct,
    substring,
    transform,
)

from newsloom.categories import CLASSES
from newsloom.functions.text import CONTENT_PREFIX, TITLE_PREFIX, has_text, plain_text
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.operators.sampling import sample_per_group
from newsloom.session import checkpoint
from newsloom.small_tables import collect_bounded

# Per-cluster sample size, sampling seed, and preview length in code points.
ARTICLES_PER_CLUSTER = 5
SAMPLE_SEED = 43
PREVIEW_LENGTH = 120

# Prompt sent to the namer; %s is replaced with the sampled texts.
PROMPT_TEMPLATE = (
    'Entre os temas "Informes", "Ciências", "Eventos" e "Vagas", qual deles as notícias abaixo tem em comum?'
    '\n\nNotícias:\n"""\n%s\n"""\n\nTema:'
)

_MAX_KEYWORDS = 100_000


class NamingRequest(NamedTuple):
    """Namer input for one cluster: the prompt and the normalised text of the sampled articles."""

    prompt: str
    normalized_texts: list[str]


# Runs on the executors and returns a theme, or None if it cannot determine one.
ClusterNamer = Callable[[NamingRequest], str | None]


@dataclass(frozen=True)
class KeywordNamer:
    """Offline namer that picks the theme with the most keyword matches in the sample. Ties go to the first theme."""

    keywords: dict[str, frozenset[str]]

    @classmethod
    def from_table(
        cls, theme_keywords: DataFrame, themes: Sequence[str] = CLASSES
    ) -> "KeywordNamer":
        """Build a namer from an editor-curated ``keyword, theme`` table."""
        rows = collect_bounded(
            theme_keywords, _MAX_KEYWORDS, "theme keywords"
        ).to_pylist()
        return cls(
            {
                theme: frozenset(
                    row["keyword"] for row in rows if row["theme"] == theme
                )
                for theme in themes
            }
        )

    def __call__(self, request: NamingRequest) -> str | None:
        words = " ".join(request.normalized_texts).split(" ")
        match_counts = {
            theme: sum(word in keywords for word in words)
            for theme, keywords in self.keywords.items()
        }
        return (
            max(match_counts, key=match_counts.get)
            if any(match_counts.values())
            else None
        )


def select_members_with_text(
    articles: DataFrame, clusters: DataFrame, cluster_col: str = "cluster"
) -> DataFrame:
    """Return ``doc_id`` and the cluster column for clustered articles that have a title and a body."""
    return join_by_id(
        clusters.select("doc_id", cluster_col),
        articles.filter(has_text()).select("doc_id"),
        "doc_id",
    )


def exclude_sampled_members(
    members: DataFrame, cluster_col: str = "cluster"
) -> DataFrame:
    """Return the members outside the default :func:`sample_articles` sample, which are never sent to the namer."""
    sampled_ids = checkpoint(
        sample_per_group(
            members, [cluster_col], "doc_id", ARTICLES_PER_CLUSTER, SAMPLE_SEED
        )
    )
    return lookup_join(
        members, sampled_ids.select("doc_id"), "doc_id", "left_anti", salt_by="doc_id"
    )


def sample_articles(
    articles: DataFrame,
    members: DataFrame,
    cluster_col: str = "cluster",
    sample_size: int = ARTICLES_PER_CLUSTER,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample each cluster's members, returning ``draw_no``, the article, its ``plain`` text and a ``preview``.

    ``members`` comes from :func:`select_members_with_text`. Sampling uses ids only, so text is joined
    and cleaned for just the sampled articles.
    """
    sampled_ids = checkpoint(
        sample_per_group(members, [cluster_col], "doc_id", sample_size, seed)
    )
    texts = articles.select("doc_id", "title", "content")
    sample = lookup_join(
        texts, sampled_ids, "doc_id", "inner", salt_by="doc_id"
    ).withColumn("plain", plain_text())
    return sample.withColumn("preview", substring("plain", 1, PREVIEW_LENGTH))


def collect_in_sample_order(value_col: str) -> Column:
    """Aggregate a column of one cluster's sample into an array ordered by ``draw_no``."""
    return sort_array(collect_list(struct("draw_no", value_col)))[value_col]


def prompt() -> Column:
    """Aggregate one cluster's sample into the namer prompt. Texts are never truncated."""

    def strip_prefixes(text: Column) -> Column:
        return replace(
            replace(text, lit(TITLE_PREFIX)), lit(CONTENT_PREFIX), lit(":  ")
        )

    return format_string(
        PROMPT_TEMPLATE,
        array_join(
            transform(collect_in_sample_order("plain"), strip_prefixes), "\n\n\n"
        ),
    )


def call_namer(
    namer: ClusterNamer, prompt_text: Column | str, normalized_texts: Column | str
) -> Column:
    """Return the namer's response without line feeds. Each evaluation calls it again, so write the result before reuse."""

    def name_batch(prompts: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                namer(NamingRequest(*args))
                for args in zip(prompts.to_pylist(), texts.to_pylist())
            ],
            pa.string(),
        )

    return replace(
        arrow_udf(name_batch, "string").asNondeterministic()(
            prompt_text, normalized_texts
        ),
        lit("\n"),
    )

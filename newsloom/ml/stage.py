"""Base classes for stages: keyword parameters, and persistence for state too large to collect to the driver."""

from collections.abc import Callable

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from newsloom import files


def param(name: str, doc: str, converter: Callable = TypeConverters.toString) -> Param:
    """Create a ``Param``. It must be assigned to a class attribute of the same name on the stage."""
    return Param(Params._dummy(), name, doc, converter)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name in self.instance.table_names:
            self.instance.tables[name].write.parquet(f"{path}/{name}")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> "Stage":
        stage = super().load(path)
        escaped_path = files.escape_glob(path)
        stage.tables = {
            name: self.sparkSession.read.parquet(f"{escaped_path}/{name}")
            for name in stage.table_names
        }
        return stage


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes its params and the DataFrames in ``table_names`` as kwargs. Tables are saved as Parquet."""

    defaults: dict = {}
    table_names: tuple[str, ...] = ()

    def __init__(self, **kwargs):
        super().__init__()
        self.tables = {
            name: kwargs.pop(name) for name in self.table_names if name in kwargs
        }
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def values_of(self, *names: str) -> dict:
        """Return the current values of the named params, e.g. to copy them from an estimator to its model."""
        return {name: self.getOrDefault(name) for name in names}

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class HasIdCol(Params):
    """Mixin for stages that sample rows by id, or use the id as a join key when a table is too large to broadcast."""

    idCol = param("idCol", "name of the column that tells rows apart")

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="doc_id")

    def getIdCol(self) -> str:
        return self.getOrDefault(self.idCol)

"""Stages that convert an article's title and body into a sparse TF-IDF vector. All of them propagate nulls."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasNumFeatures,
    HasOutputCol,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    isnotnull,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from newsloom.functions.text import combined
from newsloom.ml.stage import HasIdCol, Stage, param
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.tfidf import Vectorizer, fit_vocabulary
from newsloom.session import ship_package

_SPARSE_VECTOR_TYPE = pa.scalar(0, pa.int8())


class FieldCombiner(Stage, Transformer, HasInputCols, HasOutputCol):
    """Concatenates the title and body into a single text column used as model input."""

    defaults = {"inputCols": ["title", "content"], "outputCol": "combined"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), combined(*self.getInputCols()))


class TextNormalizer(Stage, Transformer, HasIdCol, HasInputCol, HasOutputCol):
    """Strips HTML, lemmatizes and removes stop words, using the ``stop_words`` and ``lemma_forms`` tables."""

    foldStopWords = param(
        "foldStopWords",
        "whether stop words lose case and accents too",
        TypeConverters.toBoolean,
    )
    defaults = {
        "inputCol": "combined",
        "outputCol": "normalized",
        "foldStopWords": False,
    }
    table_names = ("stop_words", "lemma_forms")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        lexicon = Lexicon(
            **self.tables, fold_stop_words=self.getOrDefault("foldStopWords")
        )
        out_col = self.getOutputCol()
        tokenized = lexicon.with_tokens(
            dataset, self.getIdCol(), col(self.getInputCol()), out_col
        )
        return tokenized.withColumn(out_col, array_join(out_col, " "))


def _to_sparse_vectors(features: Column, size: int) -> Column:
    """Convert arrays of ``term_id`` and ``weight`` structs to ``SparseVector`` values with a vectorized Arrow UDF."""

    def convert_batch(batch: pa.Array) -> pa.Array:
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        entries = batch.flatten()
        type_and_size = [
            pa.repeat(value, len(batch))
            for value in (_SPARSE_VECTOR_TYPE, pa.scalar(size, pa.int32()))
        ]
        indices_and_values = [
            pa.ListArray.from_arrays(offsets, entries.field(name))
            for name in ("term_id", "weight")
        ]
        vector_type = to_arrow_type(VectorUDT())
        columns = [
            column.cast(field.type)
            for column, field in zip(type_and_size + indices_and_values, vector_type)
        ]
        return pa.StructArray.from_arrays(
            columns, fields=list(vector_type), mask=batch.is_null()
        )

    return arrow_udf(convert_batch, VectorUDT())(sort_array(features))


class TfidfModel(Stage, Model, HasIdCol, HasInputCol, HasOutputCol, HasNumFeatures):
    """Adds an L2-normalized ``SparseVector``, using the ``vocabulary`` table of ``term``, ``term_id`` and ``idf``."""

    defaults = {"inputCol": "normalized", "outputCol": "features"}
    table_names = ("vocabulary",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        in_col = self.getInputCol()
        out_col = self.getOutputCol()
        size = self.getNumFeatures()
        tfidf_df = Vectorizer(self.tables["vocabulary"]).with_features(
            dataset, self.getIdCol(), ["term_id"], in_col, out_col
        )
        vectors = _to_sparse_vectors(when(isnotnull(in_col), col(out_col)), size)
        return tfidf_df.withColumn(out_col, vectors).withMetadata(
            out_col, {"ml_attr": {"num_attrs": size}}
        )


class Tfidf(Stage, Estimator, HasIdCol, HasInputCol, HasOutputCol):
    """Fits the vocabulary and smoothed IDF weights. Unlike ``CountVectorizer``, it has no vocabulary size limit."""

    defaults = TfidfModel.defaults

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        ship_package(dataset.sparkSession)
        vocabulary = fit_vocabulary(dataset, self.getInputCol())
        params = self.values_of("idCol", *self.defaults)
        return TfidfModel(
            vocabulary=vocabulary.table, numFeatures=vocabulary.n_terms, **params
        )

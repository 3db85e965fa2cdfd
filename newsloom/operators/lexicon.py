"""Stop word removal and dictionary-based lemmatisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from newsloom.functions import text as T
from newsloom.operators.joins import join_by_id, salted_join
from newsloom.session import stage_as_parquet
from newsloom.small_tables import collect_if_small


class Lexicon:
    """Stop words (``word``) and lemmas (``form, lemma``), matched exactly against cleaned tokens.

    Word lists within the broadcast limit are applied as a map-side lookup, with no shuffle.
    Larger lists are joined to the exploded tokens, which gives the same result.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lemma_forms: DataFrame | None = None,
        fold_stop_words: bool = False,
    ):
        """Tokens are lowercased and stripped of accents before matching, so the stop word 'não' does not
        remove 'nao' unless ``fold_stop_words`` is set. If a form has several lemmas, the first in sort order is used.
        """
        self.stop_words = stop_words
        stop_word = (
            T.fold_accents(T.lower_case("word")) if fold_stop_words else col("word")
        )
        # A null replacement drops the token.
        self._entries = stop_words.select(
            stop_word.alias("token"), lit(None).cast("string").alias("replacement")
        )
        if lemma_forms is not None:
            self._entries = self._entries.union(lemma_forms.select("form", "lemma"))
        self._shared = None
        entries = collect_if_small(self._entries)
        if entries is not None:
            # The dict keeps the last value per key, so sort descending: the smallest lemma overrides
            # the other lemmas, and a stop word's null, which sorts last, overrides them all.
            sorted_entries = entries.sort_by([("replacement", "descending")])
            replacements = dict(
                zip(
                    T.to_python_strings(sorted_entries["token"]),
                    T.to_python_strings(sorted_entries["replacement"]),
                )
            )
            self._shared = stop_words.sparkSession.sparkContext.broadcast(replacements)

    @property
    def source_tables(self) -> list[DataFrame]:
        """The tables that determine this lexicon's output."""
        return [self._entries]

    def with_tokens(
        self, df: DataFrame, id_col: str, markup: Column, output_col: str = "tokens"
    ) -> DataFrame:
        """Add an array of the cleaned, lemmatised tokens of ``markup``, in order and with stop words removed."""
        if self._shared is None:
            return self._with_joined_tokens(df, id_col, markup, output_col)
        return df.withColumn(output_col, self._replaced_tokens(markup))

    def with_normalized(self, df: DataFrame, id_col: str, markup: Column) -> DataFrame:
        """Add ``normalized``, the classifier input: the tokens from :meth:`with_tokens` joined by spaces."""
        if self._shared is None:
            tokenized_df = self._with_joined_tokens(df, id_col, markup, "normalized")
            return tokenized_df.withColumn("normalized", array_join("normalized", " "))
        return df.withColumn(
            "normalized", T.join_with_spaces(self._replaced_tokens(markup))
        )

    def _replaced_tokens(self, markup: Column) -> Column:
        broadcast_replacements = self._shared

        def replace_tokens(text_chunk: str) -> list[str]:
            tokens = T.TOKEN.findall(text_chunk)
            return [
                token
                for token in map(broadcast_replacements.value.get, tokens, tokens)
                if token is not None
            ]

        return T.split_with(T.clean_text(markup), replace_tokens)

    def _with_joined_tokens(
        self, df: DataFrame, id_col: str, markup: Column, output_col: str
    ) -> DataFrame:
        lookup_df = self._entries.groupBy("token").agg(
            bool_or(col("replacement").isNull()).alias("is_stop_word"),
            F.min("replacement").alias("replacement"),
        )
        tokenized_df = stage_as_parquet(
            df.select(id_col, T.tokens(T.clean_text(markup)).alias("tokens")), "tokens"
        )
        occurrences_df = tokenized_df.select(
            id_col, posexplode("tokens").alias("position", "token")
        )
        indexed_token = struct(
            "position", coalesce("replacement", "token").alias("token")
        )
        regrouped_df = (
            salted_join(occurrences_df, lookup_df, "token", "left", salt_by=id_col)
            .filter(~col("is_stop_word").eqNullSafe(True))
            .groupBy(id_col)
            .agg(sort_array(collect_list(indexed_token))["token"].alias("_kept"))
        )
        filtered_tokens = when(
            markup.isNotNull(), coalesce("_kept", array().cast("array<string>"))
        )
        return join_by_id(df, regrouped_df, id_col, "left").select(
            *df.columns, filtered_tokens.alias(output_col)
        )

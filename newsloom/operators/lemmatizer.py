"""Context-aware lemmatisation using a statistical model trained on the corpus itself.

Most word forms have a single lemma. Their occurrences show which words tend to precede and follow each
lemma, and an ambiguous form is then assigned the most likely lemma given its neighbouring words.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from newsloom.operators.joins import join_by_id, lookup_join, salted_join
from newsloom.session import checkpoint, stage_as_parquet
from newsloom.small_tables import collect_if_small, fits_broadcast

# Disambiguates lemmas. Takes the ambiguous occurrences (row id, ``position``, ``candidates`` and a context cue for
# the word on each side), the unambiguous occurrences of those candidates (``lemma`` and the cues), and the name of
# the id column. Returns the row id, ``position`` and ``lemma`` of each ambiguous occurrence.
LanguageModel = Callable[[DataFrame, DataFrame, str], DataFrame]
# A document-level model. Takes a batch of tokenised documents and returns one lemma per token for each.
Tagger = Callable[[list[list[str]]], Iterable[Sequence[str]]]

_CUE_COLUMNS = ("left_cue", "right_cue")
_RESOLVED_SCHEMA = "lemmas array<string>, contested array<struct<position: int, candidates: array<string>>>"


@dataclass(frozen=True)
class NeighbourModel:
    """Naive Bayes model that scores a lemma as its frequency times the likelihood of each context cue.

    Each likelihood is interpolated with a uniform distribution over all cues, weighted by ``smoothing``, so an
    unseen cue favours no lemma and frequency decides. However, a lemma observed next to either neighbouring
    word always ranks above one that was not, regardless of frequency.
    """

    smoothing: float = 0.1

    def __call__(
        self, ambiguous_df: DataFrame, unambiguous_df: DataFrame, id_col: str
    ) -> DataFrame:
        lemma_cues_df = unambiguous_df.select(
            "lemma", explode(array(*_CUE_COLUMNS)).alias("cue")
        )
        cooccurrence_df = checkpoint(lemma_cues_df.groupBy("lemma", "cue").count())
        n_cues = cooccurrence_df.select("cue").distinct().count()
        is_small = fits_broadcast(cooccurrence_df)
        frequencies_df = cooccurrence_df.groupBy("lemma").agg(
            (F.sum("count") / len(_CUE_COLUMNS)).alias("frequency")
        )

        candidates_df = ambiguous_df.withColumn("lemma", explode("candidates"))
        candidates_df = lookup_join(
            candidates_df,
            frequencies_df,
            "lemma",
            "left",
            salt_by=id_col,
            is_small=is_small,
        )
        log_score = log1p(zeroifnull("frequency"))
        for cue_col in _CUE_COLUMNS:
            pair_counts_df = cooccurrence_df.select(
                struct("lemma", "cue").alias("pair"), col("count").alias(f"n_{cue_col}")
            )
            keyed_df = candidates_df.withColumn(
                "pair", struct("lemma", col(cue_col).alias("cue"))
            )
            candidates_df = lookup_join(
                keyed_df,
                pair_counts_df,
                "pair",
                "left",
                salt_by=id_col,
                is_small=is_small,
            )
            likelihood = zeroifnull(col(f"n_{cue_col}") / col("frequency"))
            log_score += log(
                (1 - self.smoothing) * likelihood + self.smoothing / (n_cues + 1)
            )
        # At a document boundary there is no neighbouring word, so the cue is just the column name.
        is_attested = greatest(
            *[
                col(f"n_{cue_col}").isNotNull() & (col(cue_col) != cue_col)
                for cue_col in _CUE_COLUMNS
            ]
        )
        best_lemma = min_by("lemma", struct(~is_attested, -log_score, "lemma"))
        return candidates_df.groupBy(id_col, "position").agg(best_lemma.alias("lemma"))


def _build_form_candidates(lemma_forms_df: DataFrame) -> DataFrame:
    """Return the lemma ``candidates`` and an ``is_contested`` flag for each ``form``.

    The flag is true if any candidate is a lemma of an ambiguous form, whether this form or another.
    A lemma that is not listed as a form has itself as its only candidate.
    """
    listed_df = lemma_forms_df.select("form", "lemma")
    unlisted_df = join_by_id(
        listed_df.select(col("lemma").alias("form"), "lemma"),
        listed_df,
        "form",
        "left_anti",
    )
    pairs_df = listed_df.union(unlisted_df).distinct()
    ambiguous_forms_df = pairs_df.groupBy("form").count().filter("count > 1")
    contested_df = join_by_id(pairs_df, ambiguous_forms_df, "form", "left_semi").select(
        "lemma", lit(True).alias("is_contested")
    )
    flagged_df = join_by_id(pairs_df, contested_df.distinct(), "lemma", "left").fillna(
        False
    )
    return flagged_df.groupBy("form").agg(
        collect_list("lemma").alias("candidates"),
        F.max("is_contested").alias("is_contested"),
    )


def _apply_lemma_patches(array_col: str, patches: Column) -> Column:
    """Overwrite elements of ``array_col`` with ``patches``, an array of ``position`` and ``lemma`` structs."""

    def build_entry(position: Column, precedence: int, lemma: Column) -> Column:
        return struct(
            position.alias("position"),
            lit(precedence).alias("precedence"),
            lemma.alias("lemma"),
        )

    def deduplicate_by_position(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["position"].eqNullSafe(
                get(entries, i - 1)["position"]
            ),
        )

    patch_entries = transform(
        patches, lambda patch: build_entry(patch["position"], 0, patch["lemma"])
    )
    original_entries = transform(
        array_col, lambda value, position: build_entry(position, 1, value)
    )
    # Wrap the sorted entries in a single-element array so that the sort runs once instead of once per entry.
    merged = transform(
        array(sort_array(concat(patch_entries, original_entries))),
        deduplicate_by_position,
    )[0]["lemma"]
    return when(patches.isNull(), col(array_col)).otherwise(merged)


def _resolve_by_broadcast(documents_df: DataFrame, forms_table: pa.Table) -> DataFrame:
    broadcast_forms = documents_df.sparkSession.sparkContext.broadcast(forms_table)

    def resolve(token_arrays: pa.Array) -> pa.Array:
        tokens = token_arrays.flatten()
        offsets = np.r_[0, np.cumsum(token_arrays.value_lengths().fill_null(0))]
        entries = broadcast_forms.value.take(
            pc.index_in(tokens, value_set=broadcast_forms.value["form"])
        )
        candidates = entries["candidates"].combine_chunks()
        lemmas = pc.coalesce(pc.list_element(candidates, 0), tokens)
        contested_indices = np.flatnonzero(entries["is_contested"].fill_null(False))
        positions = (
            contested_indices
            - np.repeat(offsets[:-1], np.diff(offsets))[contested_indices]
        ).astype(np.int32)
        contested = pa.StructArray.from_arrays(
            [positions, candidates.take(contested_indices)], ["position", "candidates"]
        )
        fields = {
            "lemmas": pa.ListArray.from_arrays(
                offsets, lemmas, mask=token_arrays.is_null()
            ),
            "contested": pa.ListArray.from_arrays(
                np.searchsorted(contested_indices, offsets), contested
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    resolved_df = documents_df.withColumn(
        "resolved", arrow_udf(resolve, _RESOLVED_SCHEMA)("tokens")
    )
    return resolved_df.select(*documents_df.columns, "resolved.*")


def _resolve_by_join(
    documents_df: DataFrame, id_col: str, forms_df: DataFrame
) -> DataFrame:
    documents_df = checkpoint(documents_df)
    occurrences_df = documents_df.select(
        id_col, posexplode("tokens").alias("position", "form")
    )
    grouped_matches = salted_join(
        occurrences_df, forms_df, "form", "inner", salt_by=id_col
    ).groupBy(id_col)
    matches_df = grouped_matches.agg(
        collect_list(struct("position", get("candidates", 0).alias("lemma"))).alias(
            "listed"
        ),
        collect_list(when(col("is_contested"), struct("position", "candidates"))).alias(
            "contested"
        ),
    )
    joined_df = join_by_id(documents_df, matches_df, id_col, "left")
    return joined_df.select(
        *documents_df.columns,
        _apply_lemma_patches("tokens", col("listed")).alias("lemmas"),
        "contested",
    )


def _with_context_cues(occurrence: Column) -> Column:
    for cue_col, offset in zip(_CUE_COLUMNS, (-1, 1)):
        neighbour = get("tokens", occurrence["position"] + offset)
        occurrence = occurrence.withField(
            cue_col, concat_ws(" ", lit(cue_col), neighbour)
        )
    return occurrence


def lemmatize_by_tagger(
    documents_df: DataFrame, id_col: str, tagger: Tagger
) -> DataFrame:
    """Run a tagger over ``tokens`` in batches, without a shuffle, and return ``id_col`` and ``lemmas``."""

    def tag_batch(token_arrays: pa.Array) -> pa.Array:
        token_lists = token_arrays.to_pylist()
        tagger_output = iter(tagger([tokens for tokens in token_lists if tokens]))
        lemmas = pa.array(
            [tokens and list(next(tagger_output, ())) for tokens in token_lists],
            pa.list_(pa.string()),
        )
        if not lemmas.value_lengths().equals(token_arrays.value_lengths()):
            raise ValueError("The tagger must give exactly one lemma per token.")
        return lemmas

    return documents_df.select(
        id_col, arrow_udf(tag_batch, "array<string>")("tokens").alias("lemmas")
    )


def lemmatize_in_context(
    documents_df: DataFrame,
    id_col: str,
    lemma_forms_df: DataFrame,
    model: LanguageModel = NeighbourModel(),
) -> DataFrame:
    """Return ``id_col`` and ``lemmas``, with one lemma per element of ``tokens``. Unknown forms are left unchanged.

    Each token is first assigned an arbitrary candidate lemma, without a shuffle if the lexicon fits the broadcast
    limit. Only occurrences of contested lemmas (candidates of an ambiguous form) are then exploded into rows, and
    the model's predictions are merged back in.
    """
    documents_df = documents_df.select(id_col, "tokens")
    forms_df = checkpoint(_build_form_candidates(lemma_forms_df))
    forms_table = collect_if_small(forms_df)
    resolved_df = (
        _resolve_by_join(documents_df, id_col, forms_df)
        if forms_table is None
        else _resolve_by_broadcast(documents_df, forms_table)
    )
    resolved_df = stage_as_parquet(
        resolved_df.select(
            id_col, "lemmas", transform("contested", _with_context_cues).alias("cued")
        ),
        "lemmas",
    )

    occurrences_df = resolved_df.select(id_col, inline("cued"))
    is_ambiguous = array_size("candidates") > 1
    unambiguous_df = occurrences_df.filter(~is_ambiguous).withColumn(
        "lemma", get("candidates", 0)
    )
    predictions_df = model(occurrences_df.filter(is_ambiguous), unambiguous_df, id_col)
    patches_df = predictions_df.groupBy(id_col).agg(
        collect_list(struct("position", "lemma")).alias("patches")
    )
    joined_df = join_by_id(resolved_df, patches_df, id_col, "left")
    return joined_df.select(
        id_col, _apply_lemma_patches("lemmas", col("patches")).alias("lemmas")
    )

"""Tests for text cleaning and downstream term statistics. The malformed markup is synthetic test data."""

import math
import random
import time
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array_max, col, concat, lit

from newsloom.functions import text as T
from newsloom.operators.lemmatizer import lemmatize_in_context
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.sketches import estimate_distinct_counts
from newsloom.queries import clustering, text
from newsloom.small_tables import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_by_key,
    make_indexed_df,
    collect_rows,
    settings,
)


def apply_to_texts(spark, column_fn, texts):
    df = make_indexed_df(spark, "text string", texts)
    results = collect_by_key(
        df.select("id", column_fn(col("text")).alias("result")), "id", "result"
    )
    return [results[i] for i in range(len(texts))]


def test_html_to_text_edge_cases(spark):
    expected = {
        "<p>a</p><figcaption>x <b>y</b></figcaption><p>b</p>": "ab",
        "a\n \n b &amp;lt;": "a\n b &lt;",
        '1 < 2 <a title="x>y">z</a>': "1 < 2 z",
        "a<FigCaption>never closed": "a",
        "a<!-- never closed": "a",
        "a <b never closed": "a <b never closed",
        "a<b " * 250_000: "a<b " * 250_000,
        "<scripts>kept</scripts><style-x>too</style-x>": "kepttoo",
        "&a<i>mp;": "&",
        "a\r\n\r\nb": "a\r\nb",
        "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \N{REPLACEMENT CHARACTER}",
        "<p> </p>": "",
        None: None,
    }
    assert apply_to_texts(spark, T.html_to_text, list(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize("piece", ["a<b ", "<a '", "</script ", '<a "<b " '])
@pytest.mark.parametrize("opening", ["", "<script>"])
def test_strip_html_handles_unclosed_quotes_in_linear_time(opening, piece):
    for ending in ('"x>', "'x>", ""):
        assert T._strip_html(opening + piece * 51 + ending) == brute_force.html_to_text(
            opening + piece * 51 + ending
        )
        start_time = time.process_time()
        T._strip_html(opening + piece * (300_000 // len(piece)) + ending)
        assert time.process_time() - start_time < 1


def test_accent_folding_and_tokenization_edge_cases(spark):
    assert apply_to_texts(spark, T.fold_accents, ["ação nº 1ª ﬁ … Ø ß ł", None]) == [
        "acao no 1a fi ... Ø ß ł",
        None,
    ]
    texts = ["<b>Ação</b>, a&ccedil;o!", "Ac\u0327a\u0303o", " ", "", None]
    expected = [["acao", ",", "aço", "!"], ["acao"], [], [], None]
    assert (
        apply_to_texts(spark, lambda markup: T.tokens(T.clean_text(markup)), texts)
        == expected
    )


def test_cleaning_random_markup_matches_reference_scanner(spark):
    fragments = [
        *"<>'\"/!",
        "</",
        "<!--",
        "-->",
        "script",
        "Style",
        "figcaption",
        "<script>",
        "</style>",
    ]
    fragments += [*"p \n\u00a0\x1f&É\u0301Σ＜_½😀", "amp;", "&#10;", "&Eacute;"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        assert apply_to_texts(spark, T.html_to_text, texts) == list(
            map(brute_force.html_to_text, texts)
        )
        assert apply_to_texts(
            spark, lambda markup: T.tokens(T.clean_text(markup)), texts
        ) == list(map(brute_force.clean_tokens, texts))


def test_html_to_text(spark, data_dir, corpus):
    expected = {
        doc_id: (
            None if row["content"] is None else brute_force.html_to_text(row["content"])
        )
        for doc_id, row in corpus.articles.items()
    }
    assert (
        collect_by_key(text.html_to_text(spark, data_dir), "doc_id", "text") == expected
    )


def test_fold_accents(spark, data_dir, corpus):
    expected = {
        doc_id: brute_force.fold(plain_text)
        for doc_id, plain_text in corpus.plain.items()
    }
    assert collect_by_key(
        text.fold_accents(spark, data_dir), "doc_id", "folded"
    ) == corpus.per_article(expected)


def test_clean_tokens(spark, data_dir, corpus):
    assert collect_by_key(
        text.clean_tokens(spark, data_dir), "doc_id", "tokens"
    ) == corpus.per_article(corpus.tokens)


def test_stop_word_removal_and_lemmatization(spark, data_dir, corpus, join_mode):
    filtered_tokens = {
        doc_id: [t for t in tokens if t not in corpus.stop_words]
        for doc_id, tokens in corpus.tokens.items()
    }
    lemmas = {
        doc_id: corpus.base_forms(tokens) for doc_id, tokens in corpus.tokens.items()
    }
    assert collect_by_key(
        text.remove_stopwords(spark, data_dir), "doc_id", "tokens"
    ) == corpus.per_article(filtered_tokens)
    assert collect_by_key(
        text.lemmatize(spark, data_dir), "doc_id", "lemmas"
    ) == corpus.per_article(lemmas)
    normalized = collect_by_key(
        text.normalize_corpus(spark, data_dir), "doc_id", "normalized"
    )
    assert normalized == corpus.per_article(corpus.normalized)


@pytest.mark.parametrize(
    ("folded", "expected"), [(False, "nao vagas vagas"), (True, "vagas vagas")]
)
def test_accented_stop_words_match_only_with_accent_folding(
    spark, join_mode, folded, expected
):
    lexicon = Lexicon(
        create_local_dataframe(spark, [{"word": "não"}, {"word": "de"}], "word string"),
        fold_stop_words=folded,
    )
    df = make_indexed_df(spark, "text string", ["Não de vagas vagas", "de"])
    assert collect_by_key(
        lexicon.with_normalized(df, "id", col("text")), "id", "normalized"
    ) == {0: expected, 1: ""}


def test_disambiguates_lemmas_by_context(spark, join_mode):
    forms = [
        ("canto", "cantar"),
        ("canto", "canto"),
        ("cantei", "cantar"),
        ("cantos", "canto"),
    ]
    documents = [["eu", "cantei", "alto"]] * 2 + [["nos", "cantos", "escuros"]] * 3
    documents += [
        ["eu", "canto", "alto"],
        ["um", "canto", "escuros"],
        ["canto"],
        [],
        None,
    ]
    result_df = lemmatize_in_context(
        make_indexed_df(spark, "tokens array<string>", documents),
        "id",
        create_local_dataframe(
            spark,
            ({"form": form, "lemma": lemma} for form, lemma in forms),
            "form string, lemma string",
        ),
    )
    lemmas = collect_by_key(result_df, "id", "lemmas")
    assert lemmas[0] == lemmas[5] == ["eu", "cantar", "alto"]
    assert [lemmas[doc_id] for doc_id in range(6, 10)] == [
        ["um", "canto", "escuros"],
        ["canto"],
        [],
        None,
    ]


def test_language_model_resolves_only_ambiguous_tokens(spark):
    def select_last_candidate(ambiguous_df, unambiguous_df, row_id):
        assert (ambiguous_df.count(), unambiguous_df.count()) == (1, 2)
        return ambiguous_df.select(
            row_id, "position", array_max("candidates").alias("lemma")
        )

    forms = [
        ("canto", "cantar"),
        ("canto", "canto"),
        ("cantei", "cantar"),
        ("casas", "casa"),
    ]
    lexicon_df = create_local_dataframe(
        spark,
        ({"form": form, "lemma": lemma} for form, lemma in forms),
        "form string, lemma string",
    )
    documents_df = make_indexed_df(
        spark,
        "tokens array<string>",
        [["casas", "canto", "casas", "cantei", "eu", "cantar"]],
    )
    result_df = lemmatize_in_context(
        documents_df, "id", lexicon_df, select_last_candidate
    )
    assert result_df.first().lemmas == [
        "casa",
        "canto",
        "casa",
        "cantar",
        "eu",
        "cantar",
    ]


def test_lemmatize_in_context_selects_most_likely_lemma(spark, data_dir, corpus):
    filtered_tokens = {
        doc_id: [t for t in tokens if t not in corpus.stop_words]
        for doc_id, tokens in corpus.tokens.items()
    }
    ambiguous_lemmas = {
        lemma
        for lemmas in corpus.lemmas.values()
        if len(lemmas) > 1
        for lemma in lemmas
    }

    def iter_candidates_with_context(tokens):
        for prev_token, token, next_token in zip(
            [None, *tokens], tokens, [*tokens[1:], None]
        ):
            yield corpus.lemmas.get(token, [token]), [
                ("before", prev_token),
                ("after", next_token),
            ]

    unambiguous = [
        (candidates[0], features)
        for tokens in filtered_tokens.values()
        for candidates, features in iter_candidates_with_context(tokens)
        if len(candidates) == 1
    ]
    lemma_counts = Counter(lemma for lemma, _ in unambiguous)
    cooccurrences = Counter(
        (lemma, feature)
        for lemma, features in unambiguous
        if lemma in ambiguous_lemmas
        for feature in features
    )
    n_features = len({feature for _, feature in cooccurrences}) + 1

    def likelihood(lemma, features):
        probabilities = [
            0.9 * cooccurrences[lemma, feature] / max(lemma_counts[lemma], 1)
            + 0.1 / n_features
            for feature in features
        ]
        return (lemma_counts[lemma] + 1) * math.prod(probabilities)

    result = collect_by_key(
        text.lemmatize_in_context(spark, data_dir), "doc_id", "lemmas"
    )
    assert {
        doc_id for doc_id in corpus.articles if result[doc_id] is not None
    } == filtered_tokens.keys()
    for doc_id, tokens in filtered_tokens.items():
        for lemma, (candidates, features) in zip(
            result[doc_id], iter_candidates_with_context(tokens), strict=True
        ):
            assert lemma in candidates
            if len(candidates) > 1:
                candidates = [
                    candidate
                    for candidate in candidates
                    if any(
                        cooccurrences[candidate, feature]
                        for feature in features
                        if feature[1]
                    )
                ] or candidates
                assert lemma in candidates
                assert likelihood(lemma, features) == pytest.approx(
                    max(likelihood(candidate, features) for candidate in candidates),
                    abs=0,
                )


def rank_most_common(counts, n=200):
    return list(
        enumerate(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:n], 1)
    )


def test_term_frequencies(spark, data_dir, corpus):
    counts = Counter(
        term for terms in corpus.cloud_terms.values() for term in terms if term
    )
    expected = [
        {
            "term": term,
            "n_occurrences": n,
            "weight": n / max(counts.values()),
            "place": rank,
        }
        for rank, (term, n) in rank_most_common(counts)
    ]
    assert_rows(text.term_frequencies(spark, data_dir), expected, ["term"])


def test_cluster_top_terms(spark, data_dir, corpus):
    cluster_counts = [Counter() for _ in range(4)]
    for doc_id, cluster in corpus.clusters(corpus.latest_model("kmeans")).items():
        cluster_counts[cluster].update(filter(None, corpus.cloud_terms.get(doc_id, [])))
    total_counts = sum(cluster_counts, Counter())
    expected = [
        {
            "cluster": cluster,
            "term": term,
            "n_occurrences": n,
            "cluster_share": n / total_counts[term],
            "place": rank,
        }
        for cluster in range(4)
        for rank, (term, n) in rank_most_common(cluster_counts[cluster])
    ]
    assert_rows(
        clustering.cluster_top_terms(spark, data_dir), expected, ["cluster", "term"]
    )


def test_collocations(spark, data_dir, corpus, join_mode):
    counts = Counter(
        term for terms in corpus.cloud_terms.values() for term in terms if term
    )
    bigram_counts = Counter(
        bigram
        for terms in corpus.cloud_terms.values()
        for bigram in pairwise(terms)
        if all(bigram)
    )
    total = counts.total()

    def log_likelihood(successes, trials, probability):
        return successes * math.log(max(probability, 1e-10)) + (
            trials - successes
        ) * math.log(max(1 - probability, 1e-10))

    def log_likelihood_ratio(bigram_count, first_count, second_count):
        samples = [
            (bigram_count, first_count),
            (second_count - bigram_count, total - first_count),
        ]
        return 2 * sum(
            log_likelihood(successes, n, successes / n)
            - log_likelihood(successes, n, second_count / total)
            for successes, n in samples
        )

    scored_bigrams = [
        {
            "first_term": first,
            "second_term": second,
            "n_pairs": n,
            "score": log_likelihood_ratio(n, counts[first], counts[second]),
        }
        for (first, second), n in bigram_counts.items()
    ]
    expected = [row for row in scored_bigrams if row["score"] > 30]
    assert expected
    assert_rows(
        text.collocations(spark, data_dir), expected, ["first_term", "second_term"]
    )


def test_collocations_do_not_reshuffle_bigram_counts(spark, awkward_dir, capsys):
    text.collocations(spark, awkward_dir).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, corpus):
    values_by_measure = {
        "titles": [
            row["title"] for row in corpus.articles.values() if row["title"] is not None
        ],
        "contents": [
            row["content"]
            for row in corpus.articles.values()
            if row["content"] is not None
        ],
        "terms": [term for terms in corpus.terms.values() for term in terms],
    }
    result = collect_by_key(text.approx_corpus_counts(spark, data_dir), "measure")
    assert result.keys() == values_by_measure.keys()
    for measure, values in values_by_measure.items():
        assert result[measure]["n_values"] == len(values)
        assert result[measure]["n_distinct"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    term = concat(lit("t"), col("id").cast("string"))
    articles_df = spark.range(0, 40_000, 1, 1).withColumns(
        {"title": term, "content": lit(""), "normalized": term}
    )
    baseline_counts = collect_by_key(
        estimate_distinct_counts(articles_df), "measure", "n_distinct"
    )
    assert baseline_counts == pytest.approx(
        {"titles": 40_000, "contents": 1, "terms": 40_000}, rel=0.03
    )
    assert (
        collect_by_key(
            estimate_distinct_counts(articles_df.union(articles_df).repartition(5)),
            "measure",
            "n_distinct",
        )
        == baseline_counts
    )


def test_approx_top_terms_are_within_error_bounds(spark, data_dir, corpus):
    counts = Counter(
        term
        for terms in corpus.terms.values()
        for term in terms
        if not term.isdecimal()
    )
    total = counts.total()
    rows = collect_rows(text.approx_top_terms(spark, data_dir))
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        row["term"] for row in rows
    }
    for row in rows:
        assert row["n_total"] == total
        assert counts[row["term"]] >= 0.0005 * total
        assert abs(row["n_occurrences"] - counts[row["term"]]) <= 0.0002 * total


def test_custom_tagger_receives_whole_documents(spark, awkward_dir):
    tokens_by_doc = collect_by_key(
        text.remove_stopwords(spark, awkward_dir), "doc_id", "tokens"
    )
    tagged_df = text.lemmatize_in_context(
        spark,
        awkward_dir,
        tagger=lambda documents: (tokens[::-1] for tokens in documents),
    )
    assert collect_by_key(tagged_df, "doc_id", "lemmas") == {
        doc_id: tokens and tokens[::-1] for doc_id, tokens in tokens_by_doc.items()
    }
    with pytest.raises(PythonException, match="one lemma per token"):
        collect_rows(
            text.lemmatize_in_context(
                spark, awkward_dir, tagger=lambda documents: [["one"]] * len(documents)
            )
        )

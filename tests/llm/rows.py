"""Test data builders for the corpus operators. All text is synthetic."""

import functools
import random

from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from newsloom.small_tables import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_salt block chosen chunk count data end fingerprint first hashes kept lines n n_words name part place places row "
    "score size source_no span spans start stretch target depth draw form high home ids key length offset rank root "
    "serial sequence_id step turn_id vector word word_id"
).split()


def table(spark, rows, schema):
    """Create a DataFrame from tuples, adding columns whose names collide with the operators' internal columns."""
    column_names = StructType.fromDDL(schema).names
    df = create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_names
    }
    return df.withColumns(
        extra_columns | {"odd.name": create_map(lit("key"), lit(1))}
    ).coalesce(2)


def documents(spark, texts_by_id):
    """Create a documents DataFrame from a mapping of document ID to text."""
    return table(spark, texts_by_id.items(), DOCUMENTS_SCHEMA)


def prose(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubcdfglmnprstçé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def page(seed, n_paragraphs=None):
    """Return ``(html, main_text)`` for a synthetic page that uses either semantic tags or divs with classes."""
    rng = random.Random(seed)

    def random_text(max_words):
        return prose(rng.random(), rng.randint(1, max_words), words_per_line=max_words)

    def render_element(tag, class_name, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if seed % 2
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    title, *paragraphs = [
        random_text(6),
        *[random_text(60) for _ in range(n_paragraphs or rng.randint(1, 6))],
    ]
    body = "".join(
        f"<p>{text}" + f'<div class="ad">{random_text(20)}</div>' * (rng.random() < 0.2)
        for text in paragraphs
    )
    sections = [
        render_element(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4)),
        ),
        render_element("article", "post", f"<h1>{title}</h1>{body}"),
        f'<section id="comments"><div class="comment-body"><p>{random_text(60)}</p></div></section>'
        * rng.randint(0, 1),
        render_element(
            "aside", "sidebar", f"<h3>{random_text(3)}</h3><p>{random_text(30)}</p>"
        )
        * rng.randint(0, 1),
        render_element("footer", "siteFooter", f"&copy; {random_text(12)}"),
    ]
    return (
        f"<html><head><title>{title}</title></head><body>{''.join(sections)}",
        "\n".join([title, *paragraphs]),
    )


@functools.cache
def awkward_documents():
    """Return edge-case rows: nulls in every column, empty, very long and duplicate texts, and extreme and duplicate IDs."""
    passage = prose("passage", 70)
    long_text = prose("long", 30_000)
    texts = [
        None,
        "",
        " \t\r\n\f\v",
        "one",
        "two words",
        "a\u00a0b\x1cc \U0001f600 Ünï \x00 d",
        "echo " * 400,
    ]
    texts += [
        passage,
        passage,
        passage.upper(),
        f"{prose(1, 30)}\n{passage}\n{prose(2, 30)}",
    ]
    texts += [
        f"{passage}\n\n{passage}",
        long_text,
        long_text[:90_000] + "!" + long_text[90_000:],
    ]
    texts += ["x" * 70_000, "x" * 49, "x" * 50, "#a$ <b>|\n" * 9]
    sources = [None, "web", "web", "books", "Zeta", "ärt"]
    rows = [
        (3 * i - 9, text, ["en", None][i % 2], sources[i % 6], None)
        for i, text in enumerate(texts)
    ]
    rows += [
        (-(2**63), prose(3, 60), "en", "web", 1),
        (2**63 - 1, prose(3, 64), "en", "web", 1),
    ]
    return [
        *rows,
        rows[7],
        (rows[3][0], "zero", "en", "web", 4),
        (None, passage, "en", "web", 0),
    ]


def deduplicate_by_id(rows):
    """Map each non-null ID to its row with the greatest text. Rows sharing an ID must differ in text or be identical."""
    return {
        row[0]: row
        for row in sorted(rows, key=lambda row: (row[1] or "").encode())
        if row[0] is not None
    }


def get_edge_case_texts():
    return {
        doc_id: row[1] for doc_id, row in deduplicate_by_id(awkward_documents()).items()
    }

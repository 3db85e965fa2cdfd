"""Text column expressions: field concatenation, HTML stripping, accent folding and tokenization.

Spark has no built-in for Unicode normalization or HTML entities, so these steps are Arrow UDFs.
When nested, they run in a single round trip to the Python worker.
"""

import html
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, lit

from newsloom.functions.batches import sliced_udf

# Prefixes for the title and body in the input text shared by all models.
TITLE_PREFIX = "Título: "
CONTENT_PREFIX = "; Conteúdo: "

# Unicode whitespace plus the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# An unclosed tag captures the rest of the text in a group, so that the text is scanned only once.
_TAG_END = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?:>|(.*))"""
_TAG_SYNTAX = re.compile(r"""(<(?!!--)|[>"'])""")
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (figcaption|script|style)(?=[\s/>]){_TAG_END}.*?(?:</\1(?=[\s/>]){_TAG_END}|\Z)
      | [a-z/!?]{_TAG_END}
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Eight significant digits already exceed the maximum code point, and int() rejects strings with thousands of digits.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ASCII_BYTES = bytes(range(128))

TOKEN = re.compile(r"\w+|\S")
_WORD = re.compile(r"\w+")
_TERM = re.compile(r"\w{2,}")


def shorten_entities(markup: str) -> str:
    """Replace overlong decimal character references with short equivalents."""
    return _OVERLONG_ENTITY.sub(r"&#\1", markup)


def _escape_unclosed(markup: str) -> str:
    """Escape every '<' that is not followed by an unquoted '>', in a single backward pass.

    The flags track whether such a '>' lies ahead for each parser state: unquoted, double-quoted or single-quoted.
    """
    parts = _TAG_SYNTAX.split(markup)
    closes_unquoted = closes_in_double = closes_in_single = False
    for i in range(len(parts) - 2, 0, -2):
        match parts[i]:
            case ">":
                closes_unquoted = True
            case '"':
                closes_unquoted, closes_in_double = closes_in_double, closes_unquoted
            case "'":
                closes_unquoted, closes_in_single = closes_in_single, closes_unquoted
            case "<" if not closes_unquoted:
                parts[i] = "&lt;"
    return "".join(parts)


def _strip_html(markup: str) -> str:
    parts = _MARKUP.split(markup)
    if any(remainder is not None for remainder in parts[-_MARKUP.groups : -1]):
        parts = _MARKUP.split(_escape_unclosed(markup))
    text = html.unescape(shorten_entities("".join(parts[:: _MARKUP.groups + 1])))
    return "\n".join(filter(str.strip, text.split("\n")))


@cache
def _strip_accents(character: str) -> str:
    return "".join(
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    )


def _fold(text: str) -> str:
    for character in set(text.encode().translate(None, _ASCII_BYTES).decode()):
        if (folded := _strip_accents(character)) != character:
            text = text.replace(character, folded)
    return text


def _clean_markup(markup: str) -> str:
    return _strip_html(_fold(markup.lower()))


def to_python_strings(texts: pa.Array) -> Sequence[str | None]:
    """Convert an Arrow string array to Python strings. Ten times faster than ``to_pylist`` for short strings."""
    return texts.to_numpy(zero_copy_only=False)


def _map_strings(texts: pa.Array, func: Callable[[str], str]) -> pa.Array:
    return pa.array(
        [None if text is None else func(text) for text in to_python_strings(texts)],
        pa.string(),
    )


def _apply_string_udf(text: Column | str, func: Callable[[str], str]) -> Column:
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        return _map_strings(texts, func)

    return sliced_udf(rewrite_texts, "string")(text)


def _split_texts(texts: pa.Array, tokenizer: Callable[[str], list[str]]) -> pa.Array:
    segments = pc.ascii_split_whitespace(texts)
    dict_encoded = segments.values.dictionary_encode()
    token_lists = pa.array(
        list(map(tokenizer, to_python_strings(dict_encoded.dictionary))),
        pa.list_(pa.string()),
    )
    token_lists = token_lists.take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        token_lists.offsets.take(segments.offsets),
        token_lists.values,
        mask=texts.is_null(),
    )


def split_with(text: Column | str, tokenizer: Callable[[str], list[str]]) -> Column:
    """Apply ``tokenizer`` to each whitespace-delimited segment of ``text`` and return the tokens in order.

    Segments are highly repetitive, so each batch is dictionary-encoded and only distinct segments are tokenized.
    """

    def split_texts(texts: pa.Array) -> pa.Array:
        return _split_texts(texts, tokenizer)

    return sliced_udf(split_texts, "array<string>")(text)


def join_with_spaces(token_array: Column) -> Column:
    """Join the output of :func:`split_with` with spaces, without an intermediate round trip to the JVM."""

    def join_pieces(token_lists: pa.Array) -> pa.Array:
        return pc.binary_join(token_lists, pa.scalar(" ", token_lists.type.value_type))

    return sliced_udf(join_pieces, "string")(token_array)


def has_text(title_col: str = "title", content_col: str = "content") -> Column:
    """Check whether both model input fields, title and content, are non-null."""
    return col(title_col).isNotNull() & col(content_col).isNotNull()


def combined(
    title: Column | str = "title",
    content: Column | str = "content",
    title_prefix: str = TITLE_PREFIX,
    content_prefix: str = CONTENT_PREFIX,
) -> Column:
    """Concatenate the trimmed title and body with their prefixes. Returns null if either is null."""
    trim_chars = lit(WHITE_SPACE)
    return concat(
        lit(title_prefix),
        btrim(title, trim_chars),
        lit(content_prefix),
        btrim(content, trim_chars),
    )


def html_to_text(markup: Column | str) -> Column:
    """Extract plain text from an HTML fragment.

    Removes tags, comments, figure captions, scripts and styles; an unclosed comment, caption, script or style
    extends to the end of the input. Entities are decoded once and blank lines are dropped.
    """
    return _apply_string_udf(markup, _strip_html)


def plain_text() -> Column:
    """Return an article's combined text with HTML removed, for embedding and display."""
    return html_to_text(combined())


def lower_case(text: Column | str) -> Column:
    """Lowercase text using the same Unicode tables as this module's tokenizers, regardless of the JVM version."""
    return _apply_string_udf(text, str.lower)


def fold_accents(text: Column | str) -> Column:
    """Apply NFKD normalization and drop combining marks: 'ação nº' becomes 'acao no'."""
    return _apply_string_udf(text, _fold)


def clean_text(markup: Column | str) -> Column:
    """Lowercase, fold accents, then strip HTML. Entities are decoded last, so they keep their accents."""
    return _apply_string_udf(markup, _clean_markup)


def tokens(text: Column | str) -> Column:
    """Tokenize text into runs of letters, digits and underscores, plus each other non-whitespace character."""
    return split_with(text, TOKEN.findall)


def _words(stretch: str) -> list[str]:
    return [word for word in _WORD.findall(stretch.lower()) if not word.isdecimal()]


def words(text: Column | str) -> Column:
    """Extract lowercase words for word clouds, excluding punctuation and digit-only tokens."""
    return split_with(text, _words)


def tokenize_batch(texts: pa.Array, is_html: bool = False) -> pa.Array:
    """Tokenize an Arrow array inside a task like :func:`words`, stripping HTML first if ``is_html`` is set."""
    return _split_texts(_map_strings(texts, _strip_html) if is_html else texts, _words)


def terms(text: Column | str) -> Column:
    """Extract lowercase terms of two or more characters for TF-IDF, keeping duplicates."""
    return split_with(text, lambda stretch: _TERM.findall(stretch.lower()))

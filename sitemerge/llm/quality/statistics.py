"""Statistics of each whole text, in built-in functions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.words import WORD_PATTERN, split_words

WINDOW_WORDS = 5

COUNT_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What a rule may test: the counts, and these ratios between them. A ratio of nothing is 0.
RATIO_FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = (*RATIO_FEATURES, *COUNT_FEATURES)

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_stops": "[.!?]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: ``document``, the row as it was, and the ``FEATURES`` of its ``text`` (null: empty).

    ``word_chars`` counts code points in words; ``n_dup_lines`` the lines with a word that equal an
    earlier line; ``n_repeat_words`` the words in any five-word window that the text has twice or more.
    """
    rows = documents.select(
        F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    fields = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    # A filter is not pushed below a generator. Below a projection it would compute a count anew for each use.
    counted = _add_repeated_word_count(rows).select(
        "document", F.inline(F.array(fields))
    )
    ratios = [
        f"coalesce(try_divide({part}, {whole}), 0) AS {name}"
        for name, (part, whole) in RATIO_FEATURES.items()
    ]
    return counted.selectExpr("document", *COUNT_FEATURES, *ratios)


def _add_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Sorting a text's windows brings the equal ones together; each repeated one covers words up to the next."""
    following = ", ".join(f"words[i + {step}]" for step in range(1, WINDOW_WORDS))
    steps = {
        "windows": f"""transform(
            slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)),
            (word, i) -> concat_ws(' ', word, {following}))""",
        "sorted": """if(
            size(array_distinct(windows)) = size(windows),
            array(),
            sort_array(transform(windows, (phrase, start) -> named_struct('phrase', phrase, 'start', start))))""",
        "starts": """sort_array(filter(
            sorted, (own, i) -> own.phrase = get(sorted, i - 1).phrase OR own.phrase = get(sorted, i + 1).phrase
        ).start)""",
        "n_repeat_words": f"""aggregate(
            transform(starts, (start, i) -> least(get(starts, i + 1) - start, {WINDOW_WORDS})),
            0,
            (total, covered) -> total + covered)""",
    }
    for name, expression in steps.items():
        rows = rows.withColumn(name, F.expr(expression))
    return rows

"""Line-first cleaning of documents, and repetition statistics, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.expressions import SOLID, bind, solid_chars, words

#: The end of a sentence or main clause, with closing quotes and brackets after it. Commas also part menu entries.
SENTENCE_END = r"""[.!?;:…。！？；：؟।][)\]}"'”’»*_]*(?:\s|$)"""
#: Marks that part the entries of a menu or a table row, standing alone as a word.
MENU_MARK = r"[|»›>·•/](?<!\S.)(?!\S)"
#: A word that ends in a doubled mark, like "now!!" or "deal$$$".
NOISY_WORD = r"([!#$%&*<>=~^?@])\1+(?!\S)"
#: A word inside a line that is followed by itself.
DOUBLED_WORD = r"\s(\S++)(?=\s\1(?!\S))"
#: Phrases of consent banners, calls to sign up, and page furniture.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|we use cookies|privacy policy|terms of (?:use|service)|"
    r"all rights reserved|subscribe to our|sign up for|log in to|enable javascript|"
    r"click here to|share on (?:facebook|twitter)|back to top|skip to content)\b"
)


def line_fails(line: Column) -> Column:
    """Whether a line with words is noise.

    It fails if no sentence ends in it; if menu marks make up a tenth of its words, two at least;
    if a third of its words end in doubled marks or are followed by themselves; or if it holds a
    boilerplate phrase and at most twenty words.
    """
    count = F.size(words(line))

    def share(pattern: str, least: int, one_in: int) -> Column:
        return bind(F.regexp_count(line, F.lit(pattern)), lambda n: (n >= least) & (one_in * n >= count))

    return (
        ~line.rlike(SENTENCE_END)
        | share(MENU_MARK, 2, 10)
        | share(NOISY_WORD, 1, 3)
        | share(DOUBLED_WORD, 1, 3)
        | ((F.length(line) <= 400) & (count <= 20) & line.rlike(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, text_col: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Remove noisy lines from every text, then judge the document by what is left.

    Returns the input with ``text_col`` cleaned and two more columns, which replace columns of
    the same name: ``lost``, the removed share of the text's non-white characters, and
    ``passes``, false if ``lost`` exceeds ``most_lost`` or no word is left. A text without
    failing lines stays exactly as it is. A null text stays null, loses nothing and doesn't pass.
    """
    text = F.col(text_col)
    lines = F.split(text, "\n", -1)
    left = F.array_join(F.filter(lines, lambda x: ~x.rlike(SOLID) | ~line_fails(x)), "\n")
    return (
        docs.withColumn("_left", left)
        .withColumn("lost", F.when(F.col("_left") != text, 1 - solid_chars(F.col("_left")) / solid_chars(text)))
        .withColumn("lost", F.coalesce("lost", F.lit(0.0)))
        .withColumn("passes", F.coalesce(F.col("_left").rlike(SOLID) & (F.col("lost") <= most_lost), F.lit(False)))
        .withColumn(text_col, F.col("_left"))
        .drop("_left")
    )


def text_statistics(text: Column) -> Column:
    """Word and repetition counts of a whole text as one struct; all 0 for a null text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words inside five-word windows that occur twice or more in the text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(SOLID))
    return bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.when(F.size(w) > 5, _repeated_words(w)).otherwise(0).cast("long").alias("n_repeat_words"),
        ),
    )


def _repeated_words(w: Column) -> Column:
    """Words covered by repeated five-word windows.

    Windows are compared by hash. Only a text in which some hash occurs twice is sorted, to find
    the places of the repeated ones.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(5)])
    )

    def places(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        repeated = bind(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: (x["hash"] == F.get(p, i + 1)["hash"]).eqNullSafe(True)
                | (x["hash"] == F.get(p, i - 1)["hash"]).eqNullSafe(True),
            ),
        )
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(at, i + 1) - x, F.lit(5)))),
            F.lit(0),
            lambda total, x: total + x,
        )

    return bind(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(places(h), covered)),
    )

"""Chat formatting for training: templates, loss masks and reading back, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.expressions import bind

OPEN, CLOSE, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_next|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` becomes ``<\\|``, ``<\\|`` gets one more ``\\``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained: str = "assistant",
) -> DataFrame:
    """One formatted conversation per id: ``conv_id``, ``segments`` and ``formatted``.

    Turns are sorted by number (ties by role, then text; null roles and texts count as empty, null
    numbers come first). Neighbours with the same role become one message, in which ``<|im_next|>``
    parts the turns. A message is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``.
    Control strings inside texts and roles are escaped, so :func:`read_turns` gets every turn back.

    ``formatted`` is the whole text; ``segments`` is the same text in pieces ``text, loss``,
    where ``loss`` marks what the ``trained`` role said: one piece for each of its turns, without the
    control strings around it. Repeated rows are turns of their own. An
    empty table gives no rows; a null id is a conversation of its own; other columns are ignored.
    A conversation is one value of the result, so it has to fit into one row.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    collected = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def merged(said: Column) -> Column:
        """Messages of neighbouring turns with one role: cut where the role changes."""
        places = F.sequence(F.lit(1), F.size(said))
        starts = F.filter(places, lambda i: (i == 1) | (F.get(said, i - 1)["role"] != F.get(said, i - 2)["role"]))
        return bind(
            starts,
            lambda s: F.transform(
                s, lambda at, k: F.slice(said, at, F.coalesce(F.get(s, k + 1), F.size(said) + 1) - at)
            ),
        )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(message: Column) -> Column:
        role = F.get(message, F.lit(0))["role"]
        name = F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))
        header = F.concat(F.lit(OPEN), name, F.lit("\n"))
        turns = F.transform(
            message,
            lambda t, i: F.array(
                segment(F.when(i == 0, header).otherwise(F.lit(NEXT)), F.lit(False)),
                segment(escape(t["text"]), role == trained),
            ),
        )
        return F.concat(F.flatten(turns), F.array(segment(F.lit(CLOSE), F.lit(False))))

    segments = F.flatten(F.transform(bind(F.col("turns"), merged), pieces))
    return collected.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of ``role, text``."""

    def turns(block: Column) -> Column:
        cut = F.locate("\n", block)
        role = unescape(F.replace(F.left(block, cut - 1), F.lit("<|n|>"), F.lit("\n")))
        body = F.substr(block, cut + 1, F.length(block) - cut - len(CLOSE))
        return bind(
            role,
            lambda r: F.transform(
                F.split(body, r"<\|im_next\|>", -1),
                lambda text: F.struct(r.alias("role"), unescape(text).alias("text")),
            ),
        )

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, each turn unescaped by itself, with nothing between them."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and report what the formatted text holds.

    Per conversation: the number of turns and the SHA-256 of their roles and texts (a line feed
    after each), the length and SHA-256 of the text under the loss mask, and the formatted length.
    """
    made = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.withColumn("learnt", trained_text(F.col("segments"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

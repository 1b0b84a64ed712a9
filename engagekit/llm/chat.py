"""Conversations formatted into training windows of a bounded number of tokens.

Prefix sums over the tokens of its turns cut a conversation into spans of whole
turns. A window holds one span, in front of it the conversation's system turn
and as many of the turns just before the span as its budget and the history
allow. The loss mask covers the assistant texts of the span alone, so each is
learnt once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage

OPEN, CLOSE = "<|turn|>", "</s>"
#: What may follow ``<`` or ``[`` in a control string of this or of similar templates.
_CONTROL = r"(?=\|turn\|>|/?s>|/?INST\])"


#: Stretches of up to six letters or three digits, and every other character but white space.
_TOKEN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
#: A conversation is divided into blocks of this many budgets, in which spans are filled one after the other.
BLOCK = 8


def token_estimate(text: Column) -> Column:
    """About as many tokens as a byte-level BPE vocabulary makes of ``text``."""
    return F.regexp_count(text, F.lit(_TOKEN)).cast("long")


def escape(text: Column) -> Column:
    """``text`` with one backslash put into every control string, and one more where some are there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    return reduce(lambda done, pair: F.replace(done, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def _running_totals(rows: DataFrame) -> DataFrame:
    """``rows`` with ``position``, and the ``before`` tokens and ``offset`` characters of all earlier turns of the conversation.

    Turns are summed up in parts of 1,000 turn numbers, so a long conversation takes many tasks.
    """
    rows = cut_lineage(rows.withColumn("part", F.floor(F.col("turn") / 1000)))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.count(F.lit(1)), "tokens": F.sum("tokens"), "characters": F.sum(F.length("piece"))}
    parts = rows.groupBy(F.col("conv_id").alias("of"), F.col("part").alias("of_part")).agg(*[total.alias(name) for name, total in sums.items()])
    parts = parts.select("of", "of_part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_earlier") for name in sums])
    return rows.join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("of_part"))).select(
        *rows.columns,
        (F.col("n_earlier") + F.row_number().over(so_far)).alias("position"),
        (F.col("tokens_earlier") + F.sum("tokens").over(so_far) - F.col("tokens")).alias("before"),
        (F.col("characters_earlier") + F.sum(F.length("piece")).over(so_far) - F.length("piece")).alias("offset"),
    )


def _span_starts(own: Column, room: Column, budget: int) -> Column:
    """Where spans of the turns ``own`` start, in tokens before them: each takes turns as long as they fit into ``room``."""

    def take(starts: Column, x: Column) -> Column:
        start = F.element_at(starts, -1)
        fits = x["before"] + x["tokens"] - start <= F.when(start == 0, budget).otherwise(room)
        return F.when(fits | (x["before"] == start), starts).otherwise(F.concat(starts, F.array(x["before"])))

    return F.aggregate(own, F.array(own[0]["before"]), take)


def format_windows(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 512,
    history: int = 128,
    count_tokens: Callable[[Column], Column] = token_estimate,
) -> DataFrame:
    """``(conv_id, position, tokens, text, repeated, loss)``, one row per window.

    ``position`` numbers the span's first turn from 1; ``repeated`` counts the
    turns in front of the span; ``loss`` lists ``(start, length)`` of the masked
    parts of ``text`` in characters. ``tokens`` of a window are those of its turns,
    marks and roles included, each turn counted by ``count_tokens`` and as one at
    least. They exceed ``budget`` only where one turn does so alone or together with
    the system turn, which is always there if it opens the conversation. Spans of
    several turns leave ``history`` tokens free for other earlier turns.
    Turns are ordered by number, then role and text; repeated rows are turns of
    their own. Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation.
    """
    role_name = F.coalesce(F.col(role), F.lit(""))
    said = F.coalesce(F.col(text), F.lit(""))
    head = F.concat(F.lit(OPEN), escape(_replaced(role_name, ("%", "%25"), ("\n", "%0A"))), F.lit("\n"))
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        role_name.alias("role"),
        said.alias("text"),
        F.length(head).alias("head"),
        F.concat(head, escape(said), F.lit(CLOSE)).alias("piece"),
    )
    rows = _running_totals(rows.withColumn("tokens", F.greatest(F.lit(1), count_tokens(F.col("piece")))))
    opening = rows.where("position = 1 AND role = 'system'").select(
        F.col("conv_id").alias("of"), F.col("piece").alias("system"), F.col("tokens").alias("system_tokens")
    )
    # A block also gets the turns just before it that its first window may repeat.
    size = BLOCK * budget
    block = F.floor(F.col("before") / size)
    in_blocks = F.when(F.col("before") >= (block + 1) * size - history, F.array(block, block + 1)).otherwise(F.array(block))
    masked = F.struct((F.col("offset") + F.col("head")).alias("start"), (F.length("piece") - F.col("head") - len(CLOSE)).alias("length"))
    learnt = F.when(F.col("role") == "assistant", masked)
    item = F.struct("position", "before", "tokens", "offset", "piece", learnt.alias("learnt"), block.alias("home"))
    blocks = (
        rows.select("conv_id", item.alias("item"), F.explode(in_blocks).alias("block"))
        .groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .join(opening, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .withColumn("own", F.filter("items", lambda x: x["home"] == F.col("block")))
        .where(F.size("own") > 0)
    )
    room = F.lit(budget) - F.coalesce("system_tokens", F.lit(0))
    starts = blocks.withColumn("starts", _span_starts(F.col("own"), room - history, budget))
    spans = starts.select("*", F.posexplode("starts").alias("number", "start")).withColumn("end", F.get("starts", F.col("number") + 1))
    inside = lambda x: (x["before"] >= F.col("start")) & (F.col("end").isNull() | (x["before"] < F.col("end")))
    total = lambda items: F.aggregate(items, F.lit(0).cast("long"), lambda n, x: n + x["tokens"])
    has_system = F.col("system").isNotNull() & (F.col("start") > 0)
    windows = (
        spans.withColumn("span", F.filter("own", inside))
        .withColumn("free", F.least(F.lit(history), room - total(F.col("span"))))
        .withColumn(
            "again",
            F.filter(
                "items",
                lambda x: (x["before"] < F.col("start"))
                & (x["before"] >= F.col("start") - F.col("free"))
                & ((x["position"] > 1) | F.col("system").isNull()),
            ),
        )
        .withColumn("turns", F.concat("again", "span"))
        .withColumn("front", F.when(has_system, F.col("system")).otherwise(F.lit("")))
    )
    shift = F.length("front") - F.col("turns")[0]["offset"]
    in_loss = F.filter(F.transform("span", lambda x: x["learnt"]), lambda x: x.isNotNull())
    return windows.select(
        "conv_id",
        F.col("span")[0]["position"].alias("position"),
        (total(F.col("turns")) + F.when(has_system, F.col("system_tokens")).otherwise(0)).alias("tokens"),
        F.concat("front", F.array_join(F.transform("turns", lambda x: x["piece"]), "")).alias("text"),
        (F.size("again") + has_system.cast("int")).alias("repeated"),
        F.transform(in_loss, lambda x: F.struct((x["start"] + shift).cast("int").alias("start"), x["length"].alias("length"))).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """``(conv_id, position, characters, turns, learnt)`` read back from formatted windows.

    ``turns`` lists ``(role, text)`` of the span without the repeated turns in
    front of it, ``learnt`` the texts under the loss mask, both unescaped;
    ``characters`` is the length of the whole window.
    """
    pieces = F.split("text", CLOSE, -1)
    own = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - F.col("repeated") - 1)

    def parsed(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        role = _replaced(unescape(F.substring(line, len(OPEN) + 1, 1 << 30)), ("%0A", "\n"), ("%25", "%"))
        return F.struct(role.alias("role"), unescape(F.substring(piece, F.length(line) + 2, F.length(piece))).alias("text"))

    learnt = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    return windows.select(
        "conv_id", "position", F.length("text").alias("characters"), F.transform(own, parsed).alias("turns"), learnt.alias("learnt")
    )

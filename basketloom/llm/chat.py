"""Format conversations as training windows within a token budget, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Prefix sums of token counts determine window boundaries, which always fall between turns. The next
window retains the system turn and repeats some recent history. Repeated turns are excluded from the
loss, so each assistant message is a training target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from basketloom.plans.materialize import materialize, materialize_with_count
from basketloom.plans.skew import skew_join, with_join_hint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn template overhead: two markers, the role and two newlines.
_TEMPLATE_TOKENS = 5

_SECTION_KEY = ["conversation", "section"]


def escape(text: Column) -> Column:
    """Escape each ``<|`` by inserting a backslash. Sequences that already look escaped get one more."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_token_count(text: Column) -> Column:
    """Estimate the token count without a vocabulary, assuming four bytes per token."""
    return ceil(octet_length(text) / 4)


def _with_turn_index(turns: DataFrame) -> DataFrame:
    """Add each turn's ``index`` within its conversation, range partitioning so no task needs a whole conversation."""
    sorted_turns = materialize(
        turns.orderBy("conversation", "turn").withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum("n_turns").over(
        Window.partitionBy("conversation").orderBy("task")
    ) - col("n_turns")
    offsets = (
        sorted_turns.groupBy("conversation", "task")
        .agg(count("*").alias("n_turns"), F.min("serial").alias("first"))
        .select("conversation", "task", (n_preceding - col("first")).alias("shift"))
    )
    return skew_join(sorted_turns, offsets, ["conversation", "task"]).selectExpr(
        *turns.columns, "serial + shift AS index"
    )


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Split very long conversations into sections.

    Recent history and an earlier system turn are copied into each section as context, flagged as ``lent``.
    """
    unsplit_turns = turns.withColumns(
        {"section": lit(0).cast("long"), "lent": lit(False)}
    )
    turn_counts = turns.groupBy("conversation").count()
    long_conversations, n_long = materialize_with_count(
        turn_counts.filter(col("count") > section_turns).select("conversation")
    )
    if not n_long:
        return unsplit_turns

    long_conversations = with_join_hint(long_conversations, n_long)
    indexed_turns = _with_turn_index(
        turns.join(long_conversations, "conversation", "left_semi")
    )
    assigned_turns = indexed_turns.selectExpr(
        "*", f"index DIV {section_turns} AS section", "false AS lent"
    )
    history = assigned_turns.filter(
        col("index") % section_turns >= section_turns - history_turns
    ).withColumns({"section": col("section") + 1, "lent": lit(True)})
    system_turns = (
        assigned_turns.groupBy("conversation")
        .agg(
            expr("min(IF(turn.role = 'system', (index, turn), NULL)) AS system"),
            F.max("section").alias("last"),
        )
        .selectExpr(
            "conversation",
            "system.*",
            "explode(sequence(0, last)) AS section",
            "true AS lent",
        )
        .filter(col("index") < col("section") * section_turns - history_turns)
    )
    sections = (
        assigned_turns.unionByName(history).unionByName(system_turns).drop("index")
    )
    return unsplit_turns.join(
        long_conversations, "conversation", "left_anti"
    ).unionByName(sections)


def _with_prefix_sums(sections: DataFrame) -> DataFrame:
    """Aggregate each section into its ``turns``, the token count ``before`` each, and the first ``system`` index or -1."""
    cumulative_window = (
        Window.partitionBy(_SECTION_KEY)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sections.withColumn("total", F.sum("turn.n_tokens").over(cumulative_window))
        .groupBy(_SECTION_KEY)
        .agg(
            expr("sort_array(collect_list(struct(total, turn))) AS summed"),
            expr("int(count_if(lent)) AS n_lent"),
        )
        .filter("size(summed) > n_lent")
        .selectExpr(
            *_SECTION_KEY,
            "n_lent",
            "summed.turn AS turns",
            "array_prepend(summed.total, 0L) AS before",
            "int(array_position(summed.turn.role, 'system')) - 1 AS system",
        )
    )


def _token_count_sql(start: str, stop: str) -> str:
    """Build a SQL expression for the token count of turns in ``[start, stop)`` plus any retained system turn."""
    system_tokens = (
        f"IF(system >= 0 AND system < {start}, get(turns, system).n_tokens, 0)"
    )
    return f"(before[{stop}] - before[{start}] + {system_tokens})"


def _compute_window_bounds(
    sections: DataFrame, max_tokens: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Return one row per window, covering turns ``[start, stop)``, where ``fresh`` is the first new turn's index."""
    window_start_sql = f"""array_min(filter(
        sequence(greatest(at - {history_turns}, 0), at),
        earlier -> earlier = at OR (
            before[at] - before[earlier] <= {history_tokens} AND {_token_count_sql("earlier", "at + 1")} <= {max_tokens}
        )
    ))"""
    boundaries_sql = f"""aggregate(
        sequence(n_lent, size(turns) - 1),
        CAST(array() AS ARRAY<STRUCT<start: INT, fresh: INT>>),
        (found, at) -> IF(
            {_token_count_sql("try_element_at(found, -1).start", "at + 1")} <= {max_tokens},
            found,
            array_append(found, named_struct('start', {window_start_sql}, 'fresh', at))
        )
    )"""
    return (
        sections.withColumn("openings", expr(boundaries_sql))
        .select("*", posexplode_outer("openings").alias("nth", "opening"))
        .selectExpr(
            "*",
            "opening.*",
            "coalesce(get(openings, nth + 1).fresh, size(turns)) AS stop",
        )
    )


def _compute_loss_spans(formatted_turns: Column, n_repeated: Column) -> Column:
    def make_state(length: Column, n_turns: Column, spans: Column) -> Column:
        return struct(
            length.alias("length"), n_turns.alias("n_turns"), spans.alias("spans")
        )

    def update_state(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        with_target = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(
            turn["by_assistant"] & (acc["n_turns"] >= n_repeated), with_target
        ).otherwise(acc["spans"])
        return make_state(stop + len(TURN_END), acc["n_turns"] + 1, spans)

    initial_state = make_state(
        lit(0), lit(0), array().cast("array<struct<start: int, stop: int>>")
    )
    return aggregate(
        formatted_turns, initial_state, update_state, lambda acc: acc["spans"]
    )


def _format_turn(turn: Column) -> Column:
    header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
    is_assistant = turn["role"] == "assistant"
    return struct(
        header.alias("head"),
        escape(turn["text"]).alias("body"),
        is_assistant.alias("by_assistant"),
    )


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    text_tokens: Column | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window holds as many turns as fit in ``max_tokens``. It starts with the conversation's first
    system turn, if that came earlier, and as much history as fits, limited to ``history_turns`` turns
    and ``history_tokens`` tokens in total. ``text_tokens`` is the token count of a row's text and
    defaults to ``estimate_token_count``. A window also ends after every ``section_turns`` turns of the
    conversation, which bounds how much data one task collects.

    The output columns are ``conv_id``, ``first_turn`` (the zero-based index of the first new turn),
    ``text``, ``n_tokens``, ``n_repeated`` (the number of leading context-only turns) and
    ``loss_spans`` (the ``[start, stop)`` code point offsets of the new assistant messages).
    Other input columns are ignored. Use ``parse_turns`` and ``extract_targets`` to parse the output.

    Text is never truncated: an oversized turn gets a window whose ``n_tokens`` exceeds the budget. Null
    texts and roles become empty strings, and rows with a null ``conv_id`` form one conversation. Null
    turn numbers sort last, and ties are broken by role, then text. Duplicate rows count as separate
    turns. Empty input returns an empty DataFrame.
    """
    if not 0 <= history_turns < section_turns:
        raise ValueError("the history must have from 0 to fewer turns than a section")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    n_tokens = (
        greatest(
            estimate_token_count(text) if text_tokens is None else text_tokens, lit(0)
        )
        + _TEMPLATE_TOKENS
    )
    # Structs sort field by field, and their fields are compared null-safely in joins.
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text,
        n_tokens.cast("long").alias("n_tokens"),
    )
    rows = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    sections = _with_prefix_sums(
        _split_into_sections(rows, section_turns, history_turns)
    )
    windows = (
        _compute_window_bounds(sections, max_tokens, history_turns, history_tokens)
        .withColumn("n_retained", expr("int(system >= 0 AND system < start)"))
        .selectExpr(
            "conversation.conv_id",
            f"section * {section_turns} + fresh - n_lent AS first_turn",
            "concat(slice(turns, greatest(system, 0) + 1, n_retained), slice(turns, start + 1, stop - start)) AS turns",
            f"{_token_count_sql('start', 'stop')} AS n_tokens",
            "n_retained + fresh - start AS n_repeated",
        )
        .withColumn("parts", transform("turns", _format_turn))
    )
    rendered_turns = transform(
        "parts", lambda part: concat(part["head"], part["body"], lit(TURN_END))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        array_join(rendered_turns, "").alias("text"),
        "n_tokens",
        "n_repeated",
        _compute_loss_spans(col("parts"), col("n_repeated")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into the ``role`` and ``text`` of each turn, including repeated turns."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = turn.substr(F.length(role) + 2, F.length(turn))
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(
        regexp_extract_all(text, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")),
        parse_turn,
    )


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["stop"] - span["start"])
        ),
    )

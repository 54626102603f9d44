"""Thread email and forum messages into chats by matching quoted text, using only Spark SQL.

A line's quote level is its number of leading ``>`` markers. Quotes are matched in two passes:

1. Full-quote match: the shallowest quote is hashed, ignoring spacing, and joined to the latest
   earlier message with the same unquoted text. This resolves replies that quote in full, at the
   cost of two hashes per message.
2. Sentence match: quotes in the remaining replies are split into sentences and hashed, ignoring
   case, spacing and punctuation, so they still match after editing. Each sentence casts a
   length-weighted vote for the latest earlier message that contains it unquoted. The parent is the
   winner at the shallowest level that has one, so a reply whose direct parent is missing is linked
   to the next quoted ancestor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import salted_left_join
from tillhouse.operators.frames import (
    with_pushdown_barrier,
    with_stage_boundary,
    union_all,
)
from tillhouse.operators.numbering import with_consecutive_keys
from tillhouse.scratch import materialize

MIN_EVIDENCE = 20
TURNS_PER_CHAT = 256
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_HEADER = ("sent_at", "message_id", "role")
# Limits skew by capping how many messages with a frequent passage share one window partition.
_MESSAGES_PER_BLOCK = 1024

_LINES = r"""transform(
    transform(split(nvl(text, ''), '\r?\n'), line -> named_struct(
        'line', line, 'marks', regexp_extract(line, '^[ \t>]*>', 0))),
    cut -> named_struct(
        'level', length(cut.marks) - length(replace(cut.marks, '>')),
        'body', rtrim(substring(cut.line, length(cut.marks) + 1))))"""
# Drop attribution lines ("On Monday, Ann wrote:") followed by a quote, directly or after an empty
# line.
_WITHOUT_ATTRIBUTIONS = r"""filter(lines, (line, at) -> NOT (
    endswith(line.body, ':')
    AND line.body RLIKE '(?i)\\b(wrote|writes|said|schrieb|a écrit|escribió)[ :]'
    AND nvl(get(lines, at + if(get(lines, at + 1).body = '', 2, 1)).level, 0) > line.level))"""
_OWN_TEXT = r"btrim(regexp_replace(array_join(own, '\n'), '\n{3,}', '\n\n'), '\n')"


def link_replies(messages: DataFrame, min_evidence: int = MIN_EVIDENCE) -> DataFrame:
    """Link each reply to its parent and group the messages into conversations.

    Expects ``message_id``, ``sent_at`` (any sortable type), ``role`` and ``text``. Returns one row
    per message with ``message_id``, ``role``, ``text`` with quotes removed, and:

    - ``conversation_id``: the position of the conversation's root message in send order;
    - ``parent_id``, ``depth``: the message it replies to, if any, and its number of ancestors;
    - ``turn``: its zero-based position in the conversation, by depth, parent, then send order.

    A link requires ``min_evidence`` matching alphanumeric characters, or a full match of a shorter
    quote. Ties go to the later original. Messages are ordered by ``sent_at`` (nulls first), then by
    id, so a parent always precedes its reply. Duplicate rows are dropped. Null text is treated as
    empty, and any message without a matched quote starts a new conversation. Other nulls are
    preserved, extra columns are ignored, text is never truncated, and empty input returns no rows.
    Quotes are not materialized, so the input is scanned again if any need sentence matching.
    """
    keyed = _with_dedup_key(messages)
    parsed = materialize(_parse_messages(keyed))
    order_by = ["sent_at", "message_id", "key"]
    headers = parsed.select(*order_by, "said", "quote").distinct()
    numbered = with_consecutive_keys(headers, "number", order_by)
    parents = _find_parents(keyed, parsed, numbered, min_evidence)
    threads = _with_roots(numbered.select("number").join(parents, "number", "left"))

    ordered = with_consecutive_keys(
        threads, "place", ["root", "depth", "parent", "number"]
    )
    root_positions = ordered.filter("depth = 0").selectExpr("root", "place AS opening")
    ordered = salted_left_join(ordered, root_positions, "root", spread_by="number")
    parent_ids = numbered.selectExpr("number AS parent", "message_id AS parent_id")
    ordered = salted_left_join(
        materialize(ordered), parent_ids, "parent", spread_by="number"
    )
    positions = ordered.join(numbered.select("number", "key"), "number")
    texts = parsed.selectExpr("key", "message_id", "role", f"{_OWN_TEXT} AS text")
    return positions.join(texts.dropDuplicates(["key"]), "key").selectExpr(
        "root AS conversation_id",
        "place - opening AS turn",
        "message_id",
        "parent_id",
        "depth",
        "role",
        "text",
    )


def format_chats(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    turns_per_chat: int = TURNS_PER_CHAT,
) -> DataFrame:
    """Render linked messages as rows of ``conversation_id``, ``part``, ``message_ids``, ``chat``.

    The template is formatted with the role (``user`` if null) and the text. Conversations longer
    than ``turns_per_chat`` messages are split into multiple parts to bound the row size.
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("user")), "text")
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", rendered.alias("text")))
    )
    part = F.expr(f"turn DIV {turns_per_chat} AS part")
    parts = linked.groupBy("conversation_id", part).agg(turns.alias("turns"))
    return parts.selectExpr(
        "conversation_id",
        "part",
        "turns.message_id AS message_ids",
        "array_join(turns.text, '') AS chat",
    )


def _with_dedup_key(messages: DataFrame) -> DataFrame:
    """Add a deduplication ``key`` hashed from the header columns and the text."""
    key_expr = f"unhex(md5(to_json(struct({', '.join(_HEADER)}, text)))) AS key"
    return messages.selectExpr(*_HEADER, "text", key_expr)


def _with_lines(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``lines`` array of (``level``, ``body``), dropping attributions."""
    lines = with_pushdown_barrier(
        messages.withColumn("lines", F.expr(_LINES)).drop("text")
    )
    return with_pushdown_barrier(
        lines.withColumn("lines", F.expr(_WITHOUT_ATTRIBUTIONS))
    )


def _parse_messages(keyed: DataFrame) -> DataFrame:
    """Extract unquoted lines (``own``); hash them (``said``) and the shallowest ``quote``."""
    levels = _with_lines(keyed).selectExpr(
        "*", "array_min(array_remove(lines.level, 0)) AS level"
    )
    bodies = with_pushdown_barrier(levels).selectExpr(
        *_HEADER,
        "key",
        f"{_line_bodies_sql('0')} AS own",
        f"{_line_bodies_sql('level')} AS quoted",
    )
    hashes = {"said": _content_hash("own"), "quote": _content_hash("quoted")}
    return with_pushdown_barrier(bodies).withColumns(hashes).drop("quoted")


def _line_bodies_sql(level: str) -> str:
    """Build SQL for the line bodies at one quote level, with nulls for all other lines."""
    return f"transform(lines, line -> if(line.level = {level}, line.body, NULL))"


def _content_hash(bodies: str) -> Column:
    """Hash lines, ignoring spaces and wrapping. Return null if they have no letters or digits."""
    text = F.array_join(bodies, "")
    return F.when(text.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.replace(text, F.lit(" "))))


def _sentence_hashes_sql(bodies: str) -> str:
    """Build SQL that emits ``passage`` (a hash) and ``size`` for each distinct sentence."""
    normalized = rf"""transform(
        split(array_join({bodies}, '\n', ''), '[.!?]\\s|\n\n'),
        sentence -> regexp_replace(lower(sentence), '[^\\p{{L}}\\p{{N}}]+', ''))"""
    return f"""inline(transform(
        array_remove(array_distinct({normalized}), ''),
        letters -> named_struct('passage', xxhash64(letters), 'size', length(letters))))"""


def _find_parents(
    keyed: DataFrame, parsed: DataFrame, numbered: DataFrame, min_evidence: int
) -> DataFrame:
    """Return ``number`` and ``parent`` for each reply, matching full quotes, then sentences."""
    full_hashes = numbered.selectExpr(
        "number", "stack(2, 0, said, 1, quote) AS (level, passage)"
    )
    matches = _join_latest_originals(full_hashes.filter("passage IS NOT NULL"))
    matches = materialize(matches.selectExpr("number", "original AS parent"))
    unmatched = matches.filter("parent IS NULL")
    if unmatched.isEmpty():
        return matches

    numbers = numbered.select("key", "number")
    pending = keyed.join(materialize(numbers.join(unmatched, "number", "semi")), "key")
    levels = _with_lines(pending).selectExpr(
        "*", "explode(array_distinct(lines.level)) AS level"
    )
    quoted = levels.filter("level > 0").selectExpr(
        "number", "level", _sentence_hashes_sql(_line_bodies_sql("level"))
    )
    quoted = materialize(quoted.distinct())
    unquoted = parsed.selectExpr("key", "0 AS level", _sentence_hashes_sql("own"))
    quoted_hashes = with_stage_boundary(quoted.select("passage").distinct())
    unquoted = unquoted.join(quoted_hashes, "passage", "semi").join(numbers, "key")
    sentence_matches = _find_parents_by_vote(
        quoted.unionByName(unquoted.drop("key")), min_evidence
    )
    return matches.filter("parent IS NOT NULL").unionByName(sentence_matches)


def _find_parents_by_vote(passages: DataFrame, min_evidence: int) -> DataFrame:
    """Return ``number`` and the ``parent`` chosen by a length-weighted vote of quoted sentences."""
    votes = _join_latest_originals(passages).groupBy("number", "level", "original")
    votes = votes.agg(F.sum("size").alias("evidence"))
    quote_size = F.sum("evidence").over(Window.partitionBy("number", "level"))
    with_threshold = votes.withColumn(
        "needed", F.least(quote_size, F.lit(min_evidence))
    )
    candidates = with_threshold.filter("original IS NOT NULL AND evidence >= needed")
    best_match = F.max_by("original", F.struct(-F.col("level"), "evidence", "original"))
    return candidates.groupBy("number").agg(best_match.alias("parent"))


def _join_latest_originals(passages: DataFrame) -> DataFrame:
    """Join each quoted passage to ``original``, the latest earlier message that has it unquoted.

    This is a two-level as-of join, first within blocks of messages and then across blocks. It
    avoids pairing a quote with every occurrence of its passage or sending them all to one task.
    """
    blocks = passages.selectExpr("*", f"number DIV {_MESSAGES_PER_BLOCK} AS block")
    latest_original = F.max(F.when(F.col("level") == 0, F.col("number")))
    within_block = Window.partitionBy("passage", "block").orderBy(
        "number", F.desc("level")
    )
    blocks = materialize(
        blocks.withColumn("original", latest_original.over(within_block))
    )

    across_blocks = Window.partitionBy("passage").orderBy("block")
    prior_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    summaries = blocks.groupBy("passage", "block").agg(
        F.max("original").alias("latest"),
        F.bool_or(F.isnull("original")).alias("asked"),
    )
    fallbacks = summaries.withColumn(
        "carried", F.max("latest").over(prior_blocks)
    ).filter("asked")
    quotes = blocks.filter("level > 0").join(fallbacks, ["passage", "block"], "left")
    return quotes.withColumn("original", F.coalesce("original", "carried"))


def _with_roots(links: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by pointer doubling, in log2(max depth) iterations.

    Each iteration materializes only the unresolved messages, so a single deep thread is cheap.
    """
    nodes = links.selectExpr(
        "number",
        "parent",
        "nvl(parent, number) AS root",
        "bigint(parent IS NOT NULL) AS depth",
    )
    nodes = materialize(nodes)
    max_hops = 1
    resolved = []
    # A pointer that spans fewer than max_hops links has reached the root.
    while not (unresolved := nodes.filter(F.col("depth") == max_hops)).isEmpty():
        ancestors = union_all([*resolved, nodes]).selectExpr(
            "number AS root", "root AS higher", "depth AS further"
        )
        updated = salted_left_join(
            unresolved, ancestors, "root", spread_by="number"
        ).selectExpr("number", "parent", "higher AS root", "depth + further AS depth")
        resolved.append(nodes.filter(F.col("depth") < max_hops))
        nodes = materialize(updated)
        max_hops = 2 * max_hops
    return union_all([*resolved, nodes])

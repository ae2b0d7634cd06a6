"""Convert threads of messages that quote each other into chat conversations, using only DataFrame functions.

Quoted passages are hashed per sentence, so matching tolerates re-wrapping, trimming and inline replies. Each sentence
is joined to its source message, and the resulting links form the reply tree. Short threads are collected into a single
row and sorted depth-first. Longer threads are never collected: they are ordered by ranking their Euler tours, which
takes a number of joins logarithmic in the length of the longest thread.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tenorline.llm.staging import steps, store
from tenorline.operators.ordered import with_running_aggregates
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import Materializer

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
ATTRIBUTION_PATTERN = (
    r"(?md)^(?:[^\n:]*+:)++(?<=\b(?:wrote|writes):)[ \t]*+\n(?=[\n \t]*+>)"
)
SENTENCE_END_PATTERN = r"[.!?\n](?:(?<=\n)|\s|$)"
NON_ALPHANUMERIC_PATTERN = r"\P{LD}+"
MAX_TURN = 2**63 - 1
MESSAGE_KEYS = ["conv_id", "key"]
SHORT_THREAD_THRESHOLD = 64


def link_replies(
    messages: DataFrame, short_thread: int = SHORT_THREAD_THRESHOLD
) -> DataFrame:
    """Strip quotes from messages (``conv_id``, ``turn``, ``role``, ``text``) and add reply links and thread order.

    ``quoted_turns`` lists the source turn of each resolved quote level, outermost first, and ``reply_to`` is its
    first element. A level resolves to the earlier message in the conversation that is the latest source of the
    largest share of its text. ``position`` is the zero-based depth-first index, with replies in turn order, and
    ``depth`` is 0 for a root message. Attribution lines such as 'Kim wrote:' are removed along with their quote.

    Rows with a null ``conv_id`` are dropped and identical rows are deduplicated. Null turns sort last, ties on turn
    are broken deterministically, null text becomes empty and null roles are preserved. ``short_thread`` is the
    maximum number of messages to sort within a single row, and does not affect the result.
    """
    rows = messages.select(
        "conv_id",
        col("turn").cast("long"),
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    digest = xxhash64(isnull("role"), "role", "text")
    key = struct(coalesce("turn", lit(MAX_TURN)).alias("turn"), digest.alias("digest"))
    with steps(messages.sparkSession) as stage:
        parsed = stage(
            _parse_messages(
                rows.filter(col("conv_id").isNotNull()).withColumn("key", key)
            ),
            "parsed",
        )
        # Text is only shuffled after quotes are stripped. Skip this shuffle unless there are duplicate messages.
        if not parsed.groupBy(*MESSAGE_KEYS).count().filter("count > 1").isEmpty():
            parsed = stage(parsed.distinct(), "parsed")
        links = parsed.select(*MESSAGE_KEYS).join(
            _resolve_quoted_messages(parsed), MESSAGE_KEYS, "left"
        )
        links = stage(links.withColumn("parent", get("quoted", 0)), "links")
        quoted_turns = transform(
            "quoted", lambda quoted: nullif(quoted["turn"], lit(MAX_TURN))
        )
        thread_order = _compute_thread_order(links.drop("quoted"), short_thread, stage)
        replies = parsed.join(links.join(thread_order, MESSAGE_KEYS), MESSAGE_KEYS)
        replies = replies.withColumns(
            {
                "quoted_turns": coalesce(quoted_turns, array()),
                "reply_to": get(quoted_turns, 0),
            }
        )
        columns = [
            "conv_id",
            "position",
            "depth",
            "turn",
            "reply_to",
            "quoted_turns",
            "role",
            "text",
        ]
        return store(replies.select(*columns), "replies")


def format_conversations(replies: DataFrame, part_messages: int = 256) -> DataFrame:
    """Render the output of ``link_replies`` as chat text, one row per ``conv_id`` and ``part``.

    Conversations are split into parts of at most ``part_messages`` messages. ``turns`` and ``reply_to`` follow the
    message order in ``text``. A null role is rendered as 'unknown'.
    """
    role = coalesce("role", lit("unknown"))
    rendered = concat(lit("<|"), role, lit("|>\n"), "text", lit("<|end|>\n")).alias(
        "rendered"
    )
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", rendered))
    )
    parts = replies.groupBy(
        "conv_id", expr(f"position DIV {part_messages}").alias("part")
    )
    return parts.agg(sorted_messages.alias("messages")).select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.reply_to").alias("reply_to"),
        array_join("messages.rendered", "").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted text and its hashed ``sentences`` by quote ``level``, where 0 is unquoted."""

    def parse_line(text: Column) -> Column:
        prefix = regexp_extract(text, QUOTE_PREFIX_PATTERN, 0)
        level = length(translate(prefix, " \t", ""))
        return struct(
            level.alias("level"), substr(text, length(prefix) + 1).alias("body")
        )

    def normalize_sentence(sentence: Column) -> Column:
        # Most removed characters are spaces, which a literal replace strips much faster than a regex.
        return lower(
            regexp_replace(replace(sentence, lit(" ")), NON_ALPHANUMERIC_PATTERN, "")
        )

    def hash_sentences(level: Column) -> Column:
        # Consecutive lines at this quote level are concatenated; a line at any other level ends the passage.
        level_lines = transform(
            "lines",
            lambda line: when(line["level"] == level, line["body"]).otherwise("\n"),
        )
        sentences = split(array_join(level_lines, " "), SENTENCE_END_PATTERN)
        normalized = array_remove(transform(sentences, normalize_sentence), "")
        return transform(
            array_distinct(normalized),
            lambda text: struct(
                level.alias("level"),
                xxhash64(text).alias("hash"),
                length(text).alias("size"),
            ),
        )

    lines = split(
        regexp_replace(
            replace("text", lit("\r\n"), lit("\n")), ATTRIBUTION_PATTERN, ""
        ),
        r"\n",
    )
    unquoted_text = array_join(
        F.filter("lines", lambda line: line["level"] == 0)["body"], "\n"
    )
    return messages.withColumn("lines", transform(lines, parse_line)).select(
        *MESSAGE_KEYS,
        "turn",
        "role",
        btrim(unquoted_text, lit("\n")).alias("text"),
        flatten(transform(array_distinct("lines.level"), hash_sentences)).alias(
            "sentences"
        ),
    )


def _resolve_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return the keys of the messages that each message quotes, as a ``quoted`` array ordered by quote level.

    Sentences are matched to their sources with an as-of join, so a sentence shared by many messages still yields
    one row per quote.
    """

    def select_best_sources(matches: DataFrame) -> DataFrame:
        scores = (
            matches.filter("level > 0 AND original IS NOT NULL")
            .groupBy(*MESSAGE_KEYS, "level", "original")
            .sum("size")
        )
        best_source = max_by("original", struct("sum(size)", "original")).alias(
            "original"
        )
        sources_by_level = sort_array(collect_list(struct("level", "original")))[
            "original"
        ].alias("quoted")
        return (
            scores.groupBy(*MESSAGE_KEYS, "level")
            .agg(best_source)
            .groupBy(*MESSAGE_KEYS)
            .agg(sources_by_level)
        )

    sentences = parsed.select(*MESSAGE_KEYS, inline("sentences"))
    order_by = ["key", desc("level")]
    latest_source = {"original": (F.max, when(col("level") == 0, col("key")))}
    return with_running_aggregates(
        sentences,
        ["conv_id", "hash"],
        order_by,
        latest_source,
        partition_by=["conv_id"],
        then=select_best_sources,
    )


def _compute_thread_order(
    links: DataFrame, short_thread: int, stage: Materializer
) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` in the forest defined by ``parent``."""
    long_threads = links.groupBy("conv_id").count().filter(col("count") > short_thread)
    long_threads = stage(long_threads.select("conv_id"), "long_threads")
    if long_threads.isEmpty():
        return _order_by_ancestor_path(links)
    long_threads = broadcast_if_small(long_threads)
    long_thread_order = _order_by_euler_tour(
        stage(links.join(long_threads, "conv_id", "left_semi"), "long_links"), stage
    )
    return _order_by_ancestor_path(
        links.join(long_threads, "conv_id", "left_anti")
    ).unionByName(long_thread_order)


def _order_by_ancestor_path(links: DataFrame) -> DataFrame:
    """Order short threads. A message's path lists its ancestors' numbers and its own, and paths sort as they read."""

    def append_path(paths: Column, message: Column) -> Column:
        parent_path = get(
            paths, (array_position("thread.key", message["parent"]) - 1).cast("int")
        )
        return array_append(
            paths, array_append(coalesce(parent_path, array()), size(paths))
        )

    threads = links.groupBy("conv_id").agg(
        sort_array(collect_list(struct("key", "parent"))).alias("thread")
    )
    paths = sort_array(
        aggregate("thread", array().cast("array<array<int>>"), append_path)
    )
    return threads.select(
        "*", posexplode_outer(paths).alias("position", "path")
    ).select(
        "conv_id",
        get("thread.key", element_at("path", -1)).alias("key"),
        col("position").cast("long"),
        (size("path") - 1).cast("long").alias("depth"),
    )


def _order_by_euler_tour(links: DataFrame, stage: Materializer) -> DataFrame:
    """Order threads of any length by list ranking their Euler tours.

    The tour of a conversation enters and exits each message once. Each visit points to its predecessor in
    ``before``, and pointer jumping computes the cumulative ``entries`` and ``exits`` at each visit.
    """

    def build_visit_key(key_col: str, is_exit: bool) -> Column:
        return when(
            isnotnull(key_col),
            struct(col(key_col).alias("key"), lit(is_exit).alias("leaving")),
        )

    def build_tour_node(is_exit: bool, predecessor: Column) -> Column:
        entries, exits = (
            lit(int(flag)).cast("long") for flag in (not is_exit, is_exit)
        )
        fields = {
            "visit": build_visit_key("key", is_exit),
            "before": predecessor,
            "entries": entries,
            "exits": exits,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    siblings = with_running_aggregates(
        links, ["conv_id", "parent"], ["key"], {"elder": (F.max, "key")}
    )
    last_children = (
        links.groupBy("conv_id", "parent")
        .agg(F.max("key"))
        .toDF(*MESSAGE_KEYS, "youngest")
    )
    entry_node = build_tour_node(
        False,
        coalesce(build_visit_key("elder", True), build_visit_key("parent", False)),
    )
    exit_node = build_tour_node(
        True, coalesce(build_visit_key("youngest", True), build_visit_key("key", False))
    )
    tour = siblings.join(last_children, MESSAGE_KEYS, "left").select(
        "conv_id", inline(array(entry_node, exit_node))
    )
    tour, ranked_dfs = stage(tour, "tour"), []
    while not (pending := tour.filter("before IS NOT NULL")).isEmpty():
        predecessors = reduce(DataFrame.union, ranked_dfs, tour).toDF(
            "conv_id", "before", "further", "entered", "left"
        )
        next_tour = pending.join(predecessors, ["conv_id", "before"]).selectExpr(
            "conv_id",
            "visit",
            "further AS before",
            "entries + entered AS entries",
            "exits + left AS exits",
        )
        ranked_dfs.append(tour.filter("before IS NULL"))
        tour = stage(next_tour, "tour")
    entry_visits = reduce(DataFrame.union, ranked_dfs, tour).filter("NOT visit.leaving")
    return entry_visits.selectExpr(
        "conv_id",
        "visit.key",
        "entries - 1 AS position",
        "entries - exits - 1 AS depth",
    )

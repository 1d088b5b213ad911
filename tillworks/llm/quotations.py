"""Turn threads that quote each other into conversations without quotes, with built-in functions only.

Lines that begin with ``>`` are quoted, one level deeper for each mark. Their sentences and lines are
normalised, hashed and joined to the message that first wrote them. A message answers the one that it
quotes, or else the one before it.

Conversations are written in parts of a limited number of messages. One that fits a single part is put
in order within that part's row, so its text moves once. A longer one is ordered by joins and never
gathered, so it may have any length. Both ways give the same order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import sanitize_text
from tillworks.llm.joins import salted_left_join
from tillworks.llm.trees import depth_first_positions
from tillworks.operators.filters import prefilter_by_keys, split_by_keys
from tillworks.operators.ranking import with_ranks
from tillworks.session import materialize

QUOTE_START_PATTERN = r"(?md)^[ \t]*>"
# How mail programs end the line that introduces a quote, in English, French, Spanish and German.
ATTRIBUTION_PATTERN = r"(wrote|writes|a écrit|escribió|schrieb[^:]{0,80}) ?:\s*$"
SENTENCE_END_PATTERN = r"[.!?]\s|\n"
# Passages with fewer letters and digits, such as "Thanks", could come from anywhere.
MIN_PASSAGE_LENGTH = 8
MESSAGE_FORMAT = "<|%s|>\n%s\n"
PART_SIZE = 64
MESSAGE_FIELDS = (
    "position",
    "turn",
    "reply_to",
    "role",
    "text",
    "n_quoted",
    "n_linked",
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Put ``messages`` (conv_id, turn, role, text) in reply order and take their quotes out.

    Returns those columns with ``position`` (from 0; all answers to a message follow it, oldest first),
    ``reply_to`` (the turn answered), ``n_quoted`` passages, and ``n_linked`` of them to earlier messages.
    Among several quoted messages the least nested is answered, then the most quoted, then the latest.
    Fenced code is never a quote, and a text without quotes stays exactly as it is.

    Repeated rows count once. A null text is empty, and so is one that only quotes. Null turns come last,
    equal turns are ordered by role and a hash of the text, and null ids form one conversation.
    """
    short, long = _order_messages(messages, PART_SIZE)
    return _explode_parts(short).union(long)


def format_conversations(replies: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Gather the result of ``link_replies`` into rows of at most ``part_size`` messages.

    Returns ``conv_id``, ``part`` (from 0), the ``messages`` in reply order, and as ``text`` those that
    aren't empty, each below its role. A null role is written as ``unknown``.
    """
    return _format_parts(_group_into_parts(replies, part_size))


def build_conversations(messages: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """The rows of ``format_conversations(link_replies(messages))``, for one shuffle of the text less."""
    short, long = _order_messages(messages, part_size)
    return _format_parts(short.union(_group_into_parts(long, part_size)))


def _order_messages(messages: DataFrame, part_size: int) -> tuple[DataFrame, DataFrame]:
    """Conversations that fit one part as a row each, and all others as a row per message."""
    if part_size < 1:
        raise ValueError("A part holds at least one message.")
    key = "struct(struct(conv_id) AS thread, turn IS NULL AS is_last, turn, role, xxhash64(text) AS text_hash) AS key"
    texts = messages.select("conv_id", "turn", "role", sanitize_text()).selectExpr(
        key, "text"
    )
    quoting = materialize(_find_quoted_messages(texts))
    unquoted = texts.withColumn("lines", _parse_lines()).select("key", _strip_quotes())
    sizes = texts.groupBy(F.expr("struct(key.thread) AS key")).count()
    oversized = materialize(sizes.filter(F.col("count") > part_size))
    if oversized.isEmpty():
        short = _order_short_threads(unquoted, quoting)
        return short, _explode_parts(short).limit(0)
    long_texts, short_texts = split_by_keys(unquoted, oversized, ["key.thread"])
    long_quoting, short_quoting = split_by_keys(quoting, oversized, ["key.thread"])
    return _order_short_threads(short_texts, short_quoting), _order_threads_with_joins(
        long_texts, long_quoting
    )


def _group_into_parts(replies: DataFrame, part_size: int) -> DataFrame:
    parts = replies.groupBy("conv_id", F.expr(f"position DIV {part_size} AS part"))
    return parts.agg(
        F.sort_array(F.collect_list(F.struct(*MESSAGE_FIELDS))).alias("messages")
    )


def _explode_parts(parts: DataFrame) -> DataFrame:
    return parts.select("conv_id", F.inline("messages"))


def _format_parts(parts: DataFrame) -> DataFrame:
    written = F.transform(
        F.filter("messages", lambda it: it["text"] != ""),
        lambda it: F.format_string(
            MESSAGE_FORMAT, F.coalesce(it["role"], F.lit("unknown")), it["text"]
        ),
    )
    return parts.select(
        "conv_id",
        "part",
        F.expr("bigint(size(messages)) AS n_messages"),
        F.expr("aggregate(messages.n_quoted, 0L, (total, n) -> total + n) AS n_quoted"),
        F.expr("aggregate(messages.n_linked, 0L, (total, n) -> total + n) AS n_linked"),
        F.transform("messages", lambda it: it.dropFields("n_quoted", "n_linked")).alias(
            "messages"
        ),
        F.array_join(written, "").alias("text"),
    )


def _parse_lines() -> Column:
    """Each ``line`` of a text with its quote ``level``, or null if no line looks quoted."""

    def parse(section: Column, number: Column) -> Column:
        def level(line: Column) -> Column:
            marks = F.regexp_count(F.regexp_extract(line, r"^[ \t>]*", 0), F.lit(">"))
            return F.when(number % 2 == 0, marks).otherwise(0)

        return F.transform(
            F.split(section, "\n"),
            lambda it: F.struct(it.alias("line"), level(it).alias("level")),
        )

    # Cut at code fences, every second section is code.
    sections = F.split(F.concat(F.lit("\n"), "text"), "\n(?=```)")
    return F.when(
        F.col("text").rlike(QUOTE_START_PATTERN),
        F.flatten(F.transform(sections, parse)),
    )


def _drop_attribution_lines() -> Column:
    """The ``lines`` without those that only introduce a quote."""

    def introduces(it: Column, place: Column) -> Column:
        following = F.greatest(
            *(F.get("lines", place + step)["level"] for step in (0, 1, 2))
        )
        return (following > it["level"]) & it["line"].rlike(ATTRIBUTION_PATTERN)

    return F.filter("lines", lambda it, place: ~introduces(it, place))


def _strip_quotes() -> Column:
    own = F.array_join(
        F.filter(_drop_attribution_lines(), lambda it: it["level"] == 0)["line"], "\n"
    )
    tidied = F.btrim(own, F.lit(" \t\r\n"))
    return (
        F.when(F.array_max("lines.level") > 0, tidied)
        .otherwise(F.col("text"))
        .alias("text")
    )


def _hash_passages(texts: DataFrame) -> DataFrame:
    """The distinct sentences and lines of each message and ``level``, as hashes within their thread.

    Sentences survive the wrapping of a quote's lines; lines serve where there is no punctuation.
    """

    def of_level(level: Column) -> Column:
        def body(it: Column) -> Column:
            unmarked = F.regexp_replace(it["line"], r"^[\s>]+", "")
            return F.when(
                (it["level"] == level) & (unmarked != ""), unmarked
            ).otherwise("\n")

        bodies = F.transform(_drop_attribution_lines(), body)
        pieces = F.concat(
            bodies, F.split(F.array_join(bodies, " "), SENTENCE_END_PATTERN)
        )
        plain = F.transform(
            pieces, lambda it: F.regexp_replace(F.lower(it), r"[^\p{L}\p{N}]+", "")
        )
        telling = F.array_distinct(
            F.filter(plain, lambda it: F.length(it) >= MIN_PASSAGE_LENGTH)
        )
        return F.transform(
            telling,
            lambda it: F.struct(level.alias("level"), F.xxhash64(it).alias("hash")),
        )

    unquoted = F.expr(
        r"transform(split(text, '\n'), line -> struct(line AS line, 0 AS level))"
    )
    return (
        texts.select("key", F.coalesce(_parse_lines(), unquoted).alias("lines"))
        .select(
            "key",
            F.inline(F.flatten(F.transform(F.array_distinct("lines.level"), of_level))),
        )
        .selectExpr("key", "level", "struct(key.thread, hash) AS passage")
    )


def _find_quoted_messages(texts: DataFrame) -> DataFrame:
    """For each message with quotes, their counts and the key of the ``quoted`` message that it answers."""
    quotes = materialize(
        _hash_passages(texts.filter(F.col("text").rlike(QUOTE_START_PATTERN))).filter(
            "level > 0"
        )
    )
    written = _hash_passages(prefilter_by_keys(texts, quotes, ["key.thread"])).filter(
        "level = 0"
    )
    originals = (
        prefilter_by_keys(written, quotes, ["passage"])
        .groupBy("passage")
        .agg(F.min("key").alias("original"))
    )
    return (
        salted_left_join(quotes, originals, "passage", "key")
        .groupBy("key", "level", F.expr("IF(original < key, original, NULL) AS quoted"))
        .agg(F.count("*").alias("passages"))
        .groupBy("key")
        .agg(
            F.expr("sum(passages) AS n_quoted"),
            F.expr("sum(passages) FILTER (WHERE quoted IS NOT NULL) AS n_linked"),
            F.expr(
                "max_by(quoted, struct(-level, passages, quoted)) FILTER (WHERE quoted IS NOT NULL) AS quoted"
            ),
        )
    )


def _order_short_threads(texts: DataFrame, quoting: DataFrame) -> DataFrame:
    """Make one part of each short thread. Sorted by their paths from the first message, answers follow it."""
    both = texts.selectExpr("key.thread", "struct(key, text) AS message").unionByName(
        quoting.selectExpr(
            "key.thread",
            "struct(key, struct(quoted, n_quoted, n_linked) AS found) AS link",
        ),
        allowMissingColumns=True,
    )
    parent = "int(IF(link.n_linked > 0, array_position(own.key, link.quoted), n)) - 1"
    path = "array_append(nvl(get(paths, parent), array()), size(paths))"
    paths = f"aggregate(parents, CAST(array() AS array<array<int>>), (paths, parent) -> array_append(paths, {path}))"
    message = """struct(
        bigint(position) AS position, own[n].key.turn, get(own, parents[n]).key.turn AS reply_to, own[n].key.role,
        own[n].text, nvl(links[n].n_quoted, 0) AS n_quoted, nvl(links[n].n_linked, 0) AS n_linked)"""
    return (
        both.groupBy("thread")
        .agg(
            F.expr("sort_array(array_distinct(collect_list(message))) AS own"),
            F.expr("map_from_entries(collect_list(link)) AS link_by_key"),
        )
        .withColumn("links", F.expr("transform(own, it -> link_by_key[it.key])"))
        .withColumn("parents", F.expr(f"transform(links, (link, n) -> {parent})"))
        .withColumn(
            "walk",
            F.expr(f"transform(sort_array({paths}), path -> element_at(path, -1))"),
        )
        .selectExpr(
            "thread.conv_id",
            "0L AS part",
            f"transform(walk, (n, position) -> {message}) AS messages",
        )
    )


def _order_threads_with_joins(texts: DataFrame, quoting: DataFrame) -> DataFrame:
    """Number the messages of threads of any length, find their positions, and only then fetch their texts."""
    keys = materialize(texts.select("key").distinct())
    numbers = materialize(with_ranks(keys, {"node": F.col("key")}, "key"))
    placed = texts.dropDuplicates(["key"]).join(
        _with_reply_position(_build_reply_tree(numbers, quoting)), "key"
    )
    return placed.select("*", "key.turn", "key.role").select(
        "key.thread.conv_id", *MESSAGE_FIELDS
    )


def _build_reply_tree(numbers: DataFrame, quoting: DataFrame) -> DataFrame:
    """Each message's ``node`` number, that of its ``parent``, and the turn that it is a ``reply_to``."""
    as_parent = "struct(node, key.turn)"
    quoted = numbers.selectExpr("key AS quoted", f"{as_parent} AS by_quote")
    previous = numbers.selectExpr(
        "key.thread", "node + 1 AS node", f"{as_parent} AS by_turn"
    )
    answers = salted_left_join(
        materialize(quoting.withColumn("quoted", F.nvl("quoted", "key"))),
        quoted,
        "quoted",
        "key",
    )
    return materialize(
        numbers.withColumn("thread", F.col("key.thread"))
        .join(previous, ["thread", "node"], "left")
        .join(answers, "key", "left")
        .withColumn("answered", F.expr("IF(n_linked > 0, by_quote, by_turn)"))
        .fillna(0, ["n_quoted", "n_linked"])
        .selectExpr(
            "key",
            "node",
            "answered.node AS parent",
            "answered.turn AS reply_to",
            "n_quoted",
            "n_linked",
        )
    )


def _with_reply_position(tree: DataFrame) -> DataFrame:
    """Add ``position``. Only threads in which an answer skips a message have to be walked."""
    tree = tree.withColumn("thread", F.col("key.thread"))
    threads = tree.groupBy("thread").agg(
        F.expr("min(node) AS root"), F.expr("any(parent < node - 1) AS branches")
    )
    placed = materialize(salted_left_join(tree, threads, "thread", "node"))
    branching = placed.filter("branches").select("node", "parent")
    if branching.isEmpty():
        return placed.withColumn("position", F.expr("node - root"))
    walked = placed.join(depth_first_positions(branching), "node", "left")
    return walked.withColumn("position", F.expr("nvl(position, node - root)"))

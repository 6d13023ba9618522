"""Convert threads with quoted replies into chat conversations, using only DataFrame functions.

A thread (``conv_id``) contains messages ordered by ``turn``. As in email and forums, a reply quotes
its parent with one ``>`` marker per nesting level. Quotes are hashed and joined to the messages
they originate from, which gives the reply tree. Each chain of first replies in that tree becomes
one conversation, with the quotes removed.

Thread sizes can be heavily skewed, so no step collects or sorts a whole thread in a single task.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    array_union,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    lower,
    md5,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from controlscope.functions.text import serialize_row
from controlscope.llm.corpus import read_table
from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.operators.sequences import Sequences
from controlscope.sources.workspace import Scratch, materialize

# A leading ">=" is a comparison operator, not a quote marker.
QUOTE_MARKER_PATTERN = r"[ \t]*+>(?!=)"
# Attribution lines that precede a quote, such as "On Monday, Kim wrote:", in four languages.
ATTRIBUTION_PATTERN = rf"(?=.*+(?<=:)\n\s*+{QUOTE_MARKER_PATTERN}).*(?:wrote|writes|schrieb|a écrit|escribió).*+\n"
QUOTE_HEADER_PATTERN = rf"(?:{ATTRIBUTION_PATTERN}(?:[ \t]*+\n)*+)*+"
# Consecutive quoted lines at one level, including their attribution and trailing empty lines.
QUOTE_PATTERN = rf"{QUOTE_HEADER_PATTERN}(?<marks>(?:{QUOTE_MARKER_PATTERN})++).*+(?:\n(?!{ATTRIBUTION_PATTERN})\k<marks>(?!=|{QUOTE_MARKER_PATTERN}).*+)*+\n*+"
CODE = r"[ \t]*+(?<fence>```|~~~)`*+[^`\n]*+\n(?s:.*?)(?:^[ \t]*+\k<fence>.*+|\z)"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a content hash as its id and split its text into ``blocks``.

    A block is fenced code, other unquoted text, or quoted lines at one ``level`` (0 for the first
    two). Its ``passages`` are its lines and its sentences regardless of wrapping, each stored as a
    ``hash`` with its length as ``weight``. Case, spacing and inner punctuation are ignored.
    """

    def parse_block(block: Column) -> Column:
        markers = regexp_extract(
            block, rf"(?d)\A{QUOTE_HEADER_PATTERN}((?:{QUOTE_MARKER_PATTERN})++)", 1
        )
        body = regexp_replace(
            block, rf"(?d)\A(?={ATTRIBUTION_PATTERN}){QUOTE_HEADER_PATTERN}", ""
        )
        # Strip spaces with a literal replace first to reduce the work for the slower regex.
        normalised = regexp_replace(
            replace(lower(body), lit(" ")), r"[^\p{L}\p{N}.!?\n]+", ""
        )
        return struct(
            block.alias("text"),
            regexp_count(markers, lit(">")).alias("level"),
            transform(array(normalised), _hash_passages)[0].alias("passages"),
        )

    columns = ["conv_id", "turn", "role", "text"]
    text = regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n")
    # No carriage returns remain, so one can safely serve as the block delimiter.
    delimited = regexp_replace(text, f"(?md)^(?:{CODE}|{QUOTE_PATTERN})", "\r$0\r")
    blocks = transform(array_remove(split(delimited, "\r"), ""), parse_block)
    message_id = unhex(md5(serialize_row(*map(col, columns))))
    return messages.select(
        *columns[:3], message_id.alias("message"), blocks.alias("blocks")
    )


def link_quotations(parsed: DataFrame) -> DataFrame:
    """Find the earlier message (``source``) quoted by each ``message`` at each quote ``level``.

    A passage is attributed to the first message in its thread that contains it unquoted. The source
    is the message that accounts for the most quoted text, with ties going to the latest. ``traced``
    lists the indices of the blocks with any passage attributed to an earlier message.
    """
    block_structs = arrays_zip(col("blocks.level"), col("blocks.passages"))
    blocks = parsed.select(
        "conv_id", "turn", "message", posexplode(block_structs).alias("block", "own")
    )
    passages = blocks.select(*blocks.columns[:4], "own.level", inline("own.passages"))
    # Include the thread in the join key; a null ``conv_id`` is treated like any other thread.
    keyed = passages.withColumn("hash", xxhash64("conv_id", "hash")).drop("conv_id")
    first_occurrence = F.min(struct("turn", "message")).alias("origin")
    originals = keyed.filter(col("level") == 0).groupBy("hash").agg(first_occurrence)
    quotes = lookup(
        keyed.filter(col("level") > 0), originals, ["hash"], "inner", small=False
    )
    best_match = F.max(struct("weight", "origin"))
    return (
        quotes.filter(col("origin") < struct("turn", "message"))
        .groupBy("message", "level", "origin", "block")
        .agg(F.sum("weight").alias("weight"))
        .repartition("message")
        .groupBy("message", "level", "origin")
        .agg(F.sum("weight").alias("weight"), collect_list("block").alias("traced"))
        .groupBy("message", "level")
        .agg(best_match["origin"]["message"].alias("source"), _collect_traced_quotes())
    )


def order_replies(parsed: DataFrame) -> DataFrame:
    """Return each distinct ``message`` with its ``parent``, chain ``head`` and position (``place``).

    The parent is the source of the least nested traceable quote, falling back to the previous
    message. The first reply to a message continues its chain; each later reply starts a new one.
    """
    source = min_by("source", "level").alias("source")
    quote_sources = (
        link_quotations(parsed).groupBy("message").agg(source, _collect_traced_quotes())
    )
    consecutive_pairs = Sequences(parsed, ["conv_id"], ["turn", "message"]).steps()
    with Scratch(parsed.sparkSession) as scratch:
        replies = scratch.store(
            consecutive_pairs.select("next.*", col("message").alias("previous"))
            .dropna(subset="message")
            .join(quote_sources, "message", "left")
            .select(
                "message",
                "turn",
                coalesce("source", "previous").alias("parent"),
                col("source").isNotNull().alias("quotes_parent"),
                "traced",
            )
        )
        chains = _resolve_reply_chains(replies, scratch)
        ordered = (
            parsed.select("message")
            .distinct()
            .join(replies.drop("turn"), "message", "left")
            .join(chains, "message", "left")
            .withColumn("head", coalesce("head", "message"))
        )
        return materialize(ordered.fillna({"place": 0, "quotes_parent": False}))


def build_conversations(messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Return one row per ``order_replies`` chain, with its ``messages`` (turn, role, text) in order.

    A chain that branches off starts with its parent message as context; ``first_turn`` is the
    chain's own first turn. A chain longer than ``max_messages`` is split into several ``part`` rows.
    ``quoted_links`` counts the messages whose parent was determined by a quote.

    Identical rows are deduplicated. Null turns sort first and ties are broken by content hash. Null
    text is treated as empty, a null role stays null, and rows with a null ``conv_id`` form one
    thread. Only quotes that are blank or traced to an earlier message are removed; fenced code and
    all other text are kept in full. Empty input yields no rows. Other columns are ignored.
    """
    parsed = materialize(parse_messages(messages))
    ordered = order_replies(parsed)
    branches = ordered.filter((col("place") == 0) & col("parent").isNotNull())
    context = branches.select("parent", "head", lit(-1), lit(False))
    positions = ordered.select("message", "head", "place", "quotes_parent").union(
        context
    )
    chain_messages = lookup(
        positions, _strip_quotes(parsed, ordered), ["message"], "inner", small=False
    )
    part = floor(greatest("place", lit(0)) / max_messages).alias("part")
    return (
        chain_messages.groupBy("conv_id", "head", part)
        .agg(
            F.min(when(col("place") >= 0, col("said.turn"))).alias("first_turn"),
            count_if("quotes_parent").alias("quoted_links"),
            sort_array(collect_list(struct("place", "said")))["said"].alias("messages"),
        )
        .withColumn("head", lower(F.hex("head")))
        .withColumnRenamed("head", "chat_id")
    )


def run_chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations in reply order with quotes removed."""
    return build_conversations(read_table(spark, data_dir, "conversations"))


def _hash_passages(letters: Column) -> Column:
    """Hash the lines and sentences of a normalised block. An empty line ends a sentence."""
    unwrapped = replace(replace(letters, lit("\n\n"), lit(".")), lit("\n"))
    passages = array_union(split(letters, "\n"), split(unwrapped, "[.!?]"))

    def hash_passage(passage: Column) -> Column:
        return struct(xxhash64(passage).alias("hash"), length(passage).alias("weight"))

    return transform(array_remove(passages, ""), hash_passage)


def _collect_traced_quotes() -> Column:
    return flatten(collect_list("traced")).alias("traced")


def _strip_quotes(parsed: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return each distinct message's thread and content (``said``), minus traced or blank quotes."""

    def should_keep_block(block: Column, block_idx: Column) -> Column:
        is_traced = array_contains("traced", block_idx).eqNullSafe(True)
        return ~(
            is_traced
            | block.rlike(
                rf"(?d)\A{QUOTE_HEADER_PATTERN}{QUOTE_MARKER_PATTERN}[>\s]*+\z"
            )
        )

    text = btrim(
        array_join(F.filter("text", should_keep_block), ""), lit(" \t\n")
    ).alias("text")
    messages = parsed.select("message", "conv_id", "turn", "role", "blocks.text")
    return (
        messages.dropDuplicates(["message"])
        .join(ordered.select("message", "traced"), "message")
        .select("message", "conv_id", struct("turn", "role", text).alias("said"))
    )


def _resolve_reply_chains(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each first reply's chain ``head`` and position (``place``) by pointer doubling.

    All unresolved messages point the same distance up their chains, so no two share a join key and
    the join has no hot keys.
    """
    first_reply = F.min(struct("turn", "message"))["message"].alias("message")
    links = replies.groupBy(col("parent").alias("head")).agg(first_reply)
    chains = scratch.store(
        links.select("message", "head", lit(1).cast("long").alias("place"))
    )
    # The table size is constant across iterations, so decide once whether to broadcast.
    maybe_broadcast = broadcast if fits_broadcast(chains) else lambda df: df
    for iteration in count():
        is_unresolved = col("place") == 2**iteration
        if chains.filter(is_unresolved).isEmpty():
            return chains
        ancestors = maybe_broadcast(chains.toDF("head", "beyond", "more"))
        joined = chains.filter(is_unresolved).join(ancestors, "head", "left")
        updated = joined.select(
            "message",
            coalesce("beyond", "head"),
            col("place") + coalesce("more", lit(0)),
        )
        chains = scratch.store(chains.filter(~is_unresolved).union(updated))

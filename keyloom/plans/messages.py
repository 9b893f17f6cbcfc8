"""Message jobs: keyword counts per time window, and the profiles used to tune them.

Each text is lower-cased and split on runs of white space (see
:func:`keyloom.functions.text.tokenize`). Only tokens exactly equal to a
keyword count; smileys fold into ``joy`` and ``sadness``. Keyword tokens are
picked out of each message's token array before exploding, so only matches
become rows, and every count is a partial-then-final aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.labels import recode, utc_seconds_label, window_end_seconds
from keyloom.functions.text import tokenize
from keyloom.operators.ranking import top_k_per_group
from keyloom.sources import deliveries

# Tokens that are counted, and the folding of smileys into sentiments.
KEYWORDS = ("love", "hate", ":)", ":-)", ":(", ":-(")
FOLDED_KEYWORDS = {":)": "joy", ":-)": "joy", ":(": "sadness", ":-(": "sadness"}
REPORTED_KEYWORDS = ("love", "hate", "joy", "sadness")
WINDOW_SECONDS = 5
SLIDING_LENGTH_SECONDS = 30
SLIDING_SLIDE_SECONDS = 5
LATE_AFTER_SECONDS = 60
# Lateness bound of the watermarked count: a window closes once messages
# created this much later have arrived.
WATERMARK_DELAY_SECONDS = 600


def _micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def keyword_occurrences(messages: DataFrame, time_col: str = "received_at", keep=()) -> DataFrame:
    """One row per keyword occurrence: (keyword, ts) plus the ``keep`` columns,
    smileys folded."""
    hits = F.filter(tokenize("text"), lambda t: t.isin(*KEYWORDS))
    found = messages.select(*keep, F.col(time_col).alias("ts"), F.explode(hits).alias("token"))
    folded = recode("token", FOLDED_KEYWORDS, keep_unmapped=True).alias("keyword")
    return found.select(folded, "ts", *keep)


def _label_counts(counts: DataFrame) -> DataFrame:
    return counts.select("keyword", utc_seconds_label("window_end").alias("interval"),
                         F.col("count").cast("long").alias("count"))


def keyword_window_counts(messages: DataFrame, time_col: str = "received_at",
                          seconds: int = WINDOW_SECONDS, weight: str | None = None) -> DataFrame:
    """(keyword, interval, count) per epoch-aligned tumbling window on ``time_col``.

    ``interval`` is the window end as UTC ``yyyy-MM-dd HH:mm:ss``. With
    ``weight``, each occurrence counts that column's value (for example -1 to
    retract a message counted before) and zero sums are left out.
    """
    keep = (weight,) if weight else ()
    occ = keyword_occurrences(messages, time_col, keep=keep)
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    counts = occ.groupBy("keyword", window_end_seconds("ts", seconds).alias("window_end")).agg(
        amount.alias("count")
    )
    if weight:
        counts = counts.where(F.col("count") != 0)
    return _label_counts(counts)


def keyword_counts_sliding(messages: DataFrame, length: int = SLIDING_LENGTH_SECONDS,
                           slide: int = SLIDING_SLIDE_SECONDS, time_col: str = "received_at") -> DataFrame:
    """(keyword, interval, count) over windows [e - length, e) for every end e that is
    a multiple of ``slide``.

    Occurrences are first counted per ``slide``-long slot; each slot count is
    then added to the ``length / slide`` windows that cover it, so the
    expansion happens after aggregation rather than per occurrence.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    occ = keyword_occurrences(messages, time_col)
    slots = occ.groupBy("keyword", window_end_seconds("ts", slide).alias("slot_end")).agg(
        F.count(F.lit(1)).alias("count")
    )
    shifts = F.sequence(F.lit(0), F.lit(length // slide - 1))
    spread = slots.select(
        "keyword", F.explode(F.transform(shifts, lambda i: F.col("slot_end") + i * slide)).alias("window_end"),
        "count",
    )
    counts = spread.groupBy("keyword", "window_end").agg(F.sum("count").alias("count"))
    return _label_counts(counts)


def keyword_peak_intervals(counts: DataFrame, k: int = 5) -> DataFrame:
    """(keyword, rank, interval, count): each keyword's ``k`` busiest windows, by
    count descending then interval ascending."""
    top = top_k_per_group(counts, ["keyword"], [F.desc("count"), F.asc("interval")], k)
    return top.select("keyword", F.col("rank").cast("int"), "interval", "count")


def sentiment_per_interval(counts: DataFrame) -> DataFrame:
    """One row per interval with the love, hate, joy and sadness counts side by side."""
    return counts.groupBy("interval").agg(*[
        F.coalesce(F.sum(F.when(F.col("keyword") == k, F.col("count"))), F.lit(0)).cast("long").alias(k)
        for k in REPORTED_KEYWORDS
    ])


def keyword_totals(messages: DataFrame) -> DataFrame:
    """(keyword, count) over all time."""
    return keyword_occurrences(messages).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("count")
    )


def keyword_counts_by_hour_of_day(messages: DataFrame) -> DataFrame:
    """(keyword, hour_of_day, count) by the UTC hour in which messages arrived, over all days."""
    hour = F.floor(F.unix_micros("received_at") / F.lit(3_600_000_000)) % 24
    return keyword_occurrences(messages.withColumn("hour_of_day", F.pmod(hour, F.lit(24)).cast("int")),
                               keep=["hour_of_day"]).groupBy("keyword", "hour_of_day").agg(
        F.count(F.lit(1)).alias("count"))


def message_token_counts(messages: DataFrame) -> DataFrame:
    """(token, occurrences) for every token of every message."""
    return messages.select(F.explode(tokenize("text")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def trending_words(messages: DataFrame, k: int = 10, hours_before: int = 24) -> DataFrame:
    """(hour, rank, word, count, expected, score): per UTC hour of arrival, the ``k`` words whose share
    rose most against the ``hours_before`` hours before it.

    ``expected`` is what the word's share there gives for this hour. Only rising words are
    listed, and no hour without words before it. Windows hold one row per hour.
    """
    hour = F.floor(_micros("received_at") / F.lit(3_600_000_000))
    counts = messages.select(hour.alias("h"), F.explode(tokenize("text")).alias("word")).groupBy("h", "word").agg(
        F.count("*").alias("count"))
    before = Window.orderBy("h").rangeBetween(-hours_before, -1)
    totals = counts.groupBy("h").agg(F.sum("count").alias("words")).withColumn(
        "words_before", F.sum("words").over(before)).where("words_before > 0")
    of_word = Window.partitionBy("word").orderBy("h").rangeBetween(-hours_before, -1)
    expected = F.col("count_before") * F.col("words") / F.col("words_before")
    scored = counts.withColumn("count_before", F.coalesce(F.sum("count").over(of_word), F.lit(0))).join(
        totals, "h").withColumn("expected", expected).withColumn(
        "score", F.round((F.col("count") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6))
    top = top_k_per_group(scored.where("score > 0"), ["h"], [F.desc("score"), F.asc("word")], k)
    return top.select(utc_seconds_label(F.col("h") * 3600).alias("hour"), F.col("rank").cast("int"), "word", "count",
                      "expected", "score")


def message_arrival_delays(messages: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour of creation: messages, messages later than ``late_after`` seconds,
    and the largest delay in seconds."""
    created_s = F.floor(_micros("created_at") / F.lit(1_000_000))
    delay = (_micros("received_at") - _micros("created_at")) / F.lit(1_000_000.0)
    per_hour = messages.groupBy((created_s - F.pmod(created_s, F.lit(3600))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > late_after, F.lit(1))).alias("late_messages"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return per_hour.select(utc_seconds_label("hour_start").alias("hour"), "messages",
                           "late_messages", "max_delay_seconds")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One copy per msg_id: the earliest received, ties broken by text (null first)."""
    first = messages.groupBy("msg_id").agg(
        F.min(F.struct("received_at", "text", "created_at")).alias("m")
    )
    return first.select("msg_id", "m.created_at", "m.received_at", "m.text")


def keyword_counts_dedup(messages: DataFrame) -> DataFrame:
    """Keyword counts per 5-second arrival window, each message id counted once."""
    return keyword_window_counts(first_deliveries(messages))


def keyword_counts_watermarked(messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                               seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Event-time keyword counts per window, dropping messages that arrive after
    their window has closed.

    Arrival is cut into ``seconds``-long batches of ``received_at``, as a
    stream with that trigger would see it. The watermark of a batch is the
    latest ``created_at`` of all earlier batches minus ``delay_seconds``. An
    occurrence counts only when its creation window ends after the watermark
    of its batch. The watermark table holds one row per batch, not per message.
    """
    step = seconds * 1_000_000
    batch = F.floor(_micros("received_at") / F.lit(step))
    batched = messages.withColumn("__batch", batch)
    marks = _batch_watermarks(batched, seconds, delay_seconds)
    occ = keyword_occurrences(batched, "created_at", keep=("__batch",))
    # Occurrences are counted per (batch, keyword, window) before meeting the
    # watermarks, so a batch holding many messages is a few rows at the join.
    per_batch = occ.groupBy("__batch", "keyword", window_end_seconds("ts", seconds).alias("window_end")).agg(
        F.count(F.lit(1)).alias("count")
    )
    checked = per_batch.join(marks, "__batch", "left")
    kept = checked.where(F.col("__mark").isNull() | (F.col("window_end") * 1_000_000 > F.col("__mark")))
    counts = kept.groupBy("keyword", "window_end").agg(F.sum("count").alias("count"))
    return _label_counts(counts)


def _batch_watermarks(batched: DataFrame, seconds: int, delay_seconds: int) -> DataFrame:
    """(__batch, __mark): per arrival batch, the latest creation time of all earlier
    batches minus the delay, in microseconds (null for the first batch).

    The running maximum is taken in two levels so that no task orders more than
    one day of batches: within each day, then over the days' maxima.
    """
    per_day = 86400 // seconds
    latest = batched.groupBy("__batch").agg(F.max(_micros("created_at")).alias("__latest"))
    latest = latest.withColumn("__day", F.floor(F.col("__batch") / F.lit(per_day)))
    within = Window.partitionBy("__day").orderBy("__batch").rowsBetween(Window.unboundedPreceding, -1)
    in_day = latest.withColumn("__before_in_day", F.max("__latest").over(within))
    # One row per day, so this ordered window spans a small table.
    days = latest.groupBy("__day").agg(F.max("__latest").alias("__day_latest"))
    earlier_days = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("__day", F.max("__day_latest").over(earlier_days).alias("__before_day"))
    joined = in_day.join(days, "__day")
    before = F.greatest(F.col("__before_in_day"), F.col("__before_day"))
    return joined.select("__batch", (before - F.lit(delay_seconds * 1_000_000)).alias("__mark"))


# ---------------------------------------------------------------- runners

def run_keyword_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts per 5-second arrival window over all stored messages of ``folder``."""
    return keyword_window_counts(deliveries.messages(spark, folder))


def run_keyword_counts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts per 5-second creation-time window; late messages count in
    their creation window."""
    return keyword_window_counts(deliveries.messages(spark, folder), time_col="created_at")


def run_keyword_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """(keyword, interval, count) over windows [e - length, e) for every end e that is a
    multiple of ``slide``, over the deliveries in ``folder``."""
    return keyword_counts_sliding(deliveries.messages(spark, folder))


def run_keyword_counts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword counts per 5-second arrival window, each message id counted once, over the
    deliveries in ``folder``."""
    return keyword_counts_dedup(deliveries.messages(spark, folder))


def run_keyword_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time keyword counts per window, dropping messages that arrive after their
    window has closed, over the deliveries in ``folder``."""
    return keyword_counts_watermarked(deliveries.messages(spark, folder))


def run_keyword_peak_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """(keyword, rank, interval, count): each keyword's ``k`` busiest windows, by count
    descending then interval ascending, over the deliveries in ``folder``."""
    return keyword_peak_intervals(run_keyword_counts_batch(spark, folder))


def run_sentiment_per_interval(spark: SparkSession, folder: str) -> DataFrame:
    """One row per interval with the love, hate, joy and sadness counts side by side, over
    the deliveries in ``folder``."""
    return sentiment_per_interval(run_keyword_counts_batch(spark, folder))


def run_keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(keyword, count) over all time, over the deliveries in ``folder``."""
    return keyword_totals(deliveries.messages(spark, folder))


def run_keyword_counts_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword totals per UTC hour of day, to size the stream's peak load."""
    return keyword_counts_by_hour_of_day(deliveries.messages(spark, folder))


def run_message_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(token, occurrences) for every token of every message, over the deliveries in
    ``folder``."""
    return message_token_counts(deliveries.messages(spark, folder))


def run_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the ten words whose share of the messages rose most against the day before."""
    return trending_words(deliveries.messages(spark, folder))


def run_message_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of creation: messages, messages later than ``late_after`` seconds, and
    the largest delay in seconds, over the deliveries in ``folder``."""
    return message_arrival_delays(deliveries.messages(spark, folder))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw messages that state what each job returns.

_TOKENS = r"list_filter(string_split_regex(lower(text), '[ \t\n\r\f\x0B]+'), lambda t: t <> '')"
_FOLD = "CASE token WHEN ':)' THEN 'joy' WHEN ':-)' THEN 'joy' WHEN ':(' THEN 'sadness' WHEN ':-(' THEN 'sadness' ELSE token END"


def _occurrences_duckdb(time_col: str, source: str = "messages") -> str:
    return f"""
SELECT {_FOLD} AS keyword, ts FROM (
  SELECT {time_col} AS ts, unnest({_TOKENS}) AS token FROM {source})
WHERE token IN ('love', 'hate', ':)', ':-)', ':(', ':-(')
"""


def _window_label_duckdb(end_seconds: str) -> str:
    return f"strftime(make_timestamp(CAST({end_seconds} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def _window_counts_duckdb(time_col: str, source: str = "messages") -> str:
    end = "(floor(epoch_us(ts) / 5000000) * 5 + 5)"
    return f"""
SELECT keyword, {_window_label_duckdb(end)} AS interval, count(*) AS count
FROM ({_occurrences_duckdb(time_col, source)}) GROUP BY 1, 2
"""


KEYWORD_COUNTS_BATCH_DUCKDB_SQL = _window_counts_duckdb("received_at")
STREAM_KEYWORD_COUNTS_DUCKDB_SQL = KEYWORD_COUNTS_BATCH_DUCKDB_SQL
KEYWORD_COUNTS_EVENT_TIME_DUCKDB_SQL = _window_counts_duckdb("created_at")

KEYWORD_COUNTS_SLIDING_DUCKDB_SQL = f"""
WITH occ AS ({_occurrences_duckdb("received_at")}),
ends AS (SELECT keyword, floor(epoch_us(ts) / 5000000) * 5 + 5 + 5 * t.i AS e
         FROM occ, (SELECT unnest(range(6)) AS i) t)
SELECT keyword, {_window_label_duckdb("e")} AS interval, count(*) AS count FROM ends GROUP BY 1, 2
"""

KEYWORD_PEAK_INTERVALS_DUCKDB_SQL = f"""
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY count DESC, interval ASC) AS INTEGER) AS rank,
       interval, count
FROM ({KEYWORD_COUNTS_BATCH_DUCKDB_SQL})
QUALIFY rank <= 5
"""

SENTIMENT_PER_INTERVAL_DUCKDB_SQL = f"""
SELECT interval,
       CAST(coalesce(sum(count) FILTER (WHERE keyword = 'love'), 0) AS BIGINT) AS love,
       CAST(coalesce(sum(count) FILTER (WHERE keyword = 'hate'), 0) AS BIGINT) AS hate,
       CAST(coalesce(sum(count) FILTER (WHERE keyword = 'joy'), 0) AS BIGINT) AS joy,
       CAST(coalesce(sum(count) FILTER (WHERE keyword = 'sadness'), 0) AS BIGINT) AS sadness
FROM ({KEYWORD_COUNTS_BATCH_DUCKDB_SQL}) GROUP BY interval
"""

KEYWORD_TOTALS_DUCKDB_SQL = f"""
SELECT keyword, count(*) AS count FROM ({_occurrences_duckdb("received_at")}) GROUP BY 1
"""

KEYWORD_COUNTS_BY_HOUR_OF_DAY_DUCKDB_SQL = f"""
SELECT keyword, CAST(epoch_us(ts) // 3600000000 % 24 AS INTEGER) AS hour_of_day, count(*) AS count
FROM ({_occurrences_duckdb("received_at")}) GROUP BY 1, 2
"""

MESSAGE_TOKEN_COUNTS_DUCKDB_SQL = f"""
SELECT token, count(*) AS occurrences FROM (SELECT unnest({_TOKENS}) AS token FROM messages) GROUP BY 1
"""

MESSAGE_ARRIVAL_DELAYS_DUCKDB_SQL = """
SELECT strftime(make_timestamp(epoch_us(created_at) // 3600000000 * 3600000000), '%Y-%m-%d %H:00:00') AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 > 60) AS late_messages,
       max((epoch_us(received_at) - epoch_us(created_at)) / 1000000.0) AS max_delay_seconds
FROM messages GROUP BY 1
"""

KEYWORD_COUNTS_DEDUP_DUCKDB_SQL = _window_counts_duckdb(
    "received_at",
    "(SELECT * FROM messages QUALIFY row_number() OVER "
    "(PARTITION BY msg_id ORDER BY received_at, text NULLS FIRST) = 1)",
)

TRENDING_WORDS_DUCKDB_SQL = f"""
WITH t AS (SELECT epoch_us(received_at) // 3600000000 AS h, unnest({_TOKENS}) AS word FROM messages),
c AS (SELECT h, word, count(*) AS count FROM t GROUP BY ALL),
n AS (SELECT h, sum(count) AS words FROM c GROUP BY h),
b AS (SELECT *, sum(words) OVER (ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS words_before FROM n),
e AS (SELECT h, word, count, coalesce(sum(count) OVER (
        PARTITION BY word ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS count_before FROM c),
s AS (SELECT h, word, count, CAST(count_before * words / words_before AS DOUBLE) AS expected
      FROM e JOIN b USING (h) WHERE words_before > 0),
r AS (SELECT *, round((count - expected) / sqrt(expected + 1), 6) AS score FROM s)
SELECT strftime(make_timestamp(h * 3600000000), '%Y-%m-%d %H:00:00') AS hour,
       CAST(row_number() OVER (PARTITION BY h ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, expected, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""

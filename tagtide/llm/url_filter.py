"""Judge web captures by the block and allow lists as they stood when each page was fetched.

Hosts change hands, so today's list says little about a page fetched years ago. The lists are kept as dated
entries instead. Each entry becomes an interval of validity, and an as-of join finds the intervals that hold a
capture's fetch time. All of it is done by built-in expressions. Lists that are too large to broadcast are joined
with salts, since one host, or one URL, may have a large part of all captures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tables import enrich_from_lookup, join_skewed
from tagtide.operators.joins import join_by_frequency
from tagtide.operators.ranking import with_position
from tagtide.sources.scratch import materialize, materialize_with_metrics

# What an entry can do, from the weakest to the strongest.
ACTIONS = ("remove", "allow", "block")

_MAX_TIMESTAMP_MICROS = (1 << 63) - 1
_HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures (``url``, ``fetched_at``) with ``blocked``, and why: ``list_name``, ``rule`` and ``valid_from``.

    ``entries`` are as in :func:`validity_intervals`. A rule covers its host with all subdomains, and its path with
    everything below it. Of the rules that were valid at the fetch time, the one with the longest host decides, and
    then the longest path. Between equal rules of different lists a block wins, and then the later entry.

    A capture that no rule covers is not blocked and has no rule, and so is one whose URL is null or has no host. One
    without a fetch time is judged by the entries that never end. Repeated captures get the same verdict.
    """
    intervals, deepest = materialize_with_metrics(
        build_validity_intervals(entries),
        n_labels=F.max("n_labels"),
        n_segments=F.max("n_segments"),
    )
    capture = F.struct(
        F.col("url"),
        _to_epoch_micros("fetched_at", _MAX_TIMESTAMP_MICROS - 1).alias("at"),
    )
    parsed = captures.select(
        capture.alias("key"),
        _parse_host_labels("url").alias("labels"),
        _parse_path_segments("url").alias("segments"),
    )
    rules = _generate_candidate_rules(
        F.col("labels"),
        F.col("segments"),
        deepest.n_labels or 1,
        deepest.n_segments or 0,
    )
    probes = parsed.select(
        "key", F.col("key.at").alias("at"), F.explode(rules).alias("rule")
    )

    is_block = (F.col("action") == "block").alias("blocked")
    strongest = F.max(
        F.struct("n_labels", "n_segments", is_block, "valid_from", "list_name", "rule")
    )
    verdicts = (
        _as_of_join(probes, intervals).groupBy("key").agg(strongest.alias("fact"))
    )

    def columns(verdict: Column) -> dict[str, Column]:
        reasons = {name: verdict[name] for name in ("list_name", "rule", "valid_from")}
        return {"blocked": F.coalesce(verdict["blocked"], F.lit(False)), **reasons}

    verdict_bytes = _total_byte_length("key.url", "fact.rule", "fact.list_name")
    return enrich_from_lookup(
        captures, capture, verdicts, columns, verdict_bytes, is_skewed=True
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """When each list blocked or allowed each ``rule``: from ``valid_from`` until before ``valid_to``, if it has one.

    An entry has a ``list_name``, a ``pattern`` (a host, with or without a path), one of the ``ACTIONS`` as its
    ``action``, an ``effective_at`` and an ``expires_at``, which may be null. It holds until it expires or its list
    has a later entry for the same rule. Of entries at the same instant the strongest counts, and then the
    longest-lived. Entries without a host, a known action or a date are ignored; a null list name is a list.
    """
    actions = F.array(*map(F.lit, ACTIONS))
    strength = F.array_position(actions, F.lower(F.trim("action"))).cast("int")
    parsed = entries.select(
        "list_name",
        _parse_host_labels("pattern").alias("labels"),
        _parse_path_segments("pattern").alias("segments"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.struct(
            strength.alias("strength"),
            _to_epoch_micros("expires_at", _MAX_TIMESTAMP_MICROS).alias("expiry"),
        ).alias("terms"),
    )
    usable = parsed.filter(
        (F.size("labels") > 0)
        & (F.col("terms.strength") > 0)
        & F.col("valid_from").isNotNull()
    )
    changes = usable.groupBy(
        "list_name",
        _build_rule_key(F.col("labels"), F.col("segments")).alias("rule"),
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
        "valid_from",
    ).agg(F.max("terms").alias("terms"))

    # Successors are found by position in one global order, so a rule with a long history is no single task's work.
    history = F.struct("list_name", "rule")
    ordered = with_position(changes, ["list_name", "rule", "valid_from"]).withColumn(
        "history", history
    )
    successors = ordered.select(
        (F.col("position") - 1).alias("position"),
        "history",
        F.unix_micros("valid_from").alias("replaced"),
    )
    end = F.nullif(F.least("terms.expiry", "replaced"), F.lit(_MAX_TIMESTAMP_MICROS))
    intervals = ordered.join(successors, ["position", "history"], "left").select(
        "list_name",
        "rule",
        "n_labels",
        "n_segments",
        F.get(actions, F.col("terms.strength") - 1).alias("action"),
        "valid_from",
        F.timestamp_micros(end).alias("valid_to"),
    )
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return intervals.filter((F.col("action") != "remove") & lasts)


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each probe with the intervals of its ``rule`` that hold its time ``at``.

    A rule's history is cut into as many periods as it has intervals, and the period is part of the join key. So a
    probe meets only the few intervals near its time, also where a rule has changed a million times.
    """
    timed = intervals.withColumns(
        {
            "start": F.unix_micros("valid_from"),
            "stop": _to_epoch_micros("valid_to", _MAX_TIMESTAMP_MICROS),
        }
    )
    spans = timed.groupBy(F.xxhash64("rule").alias("rule_hash")).agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.count("*").alias("n_periods"),
    )
    calendars = materialize(spans)

    def period(time: Column) -> Column:
        elapsed = F.greatest(F.least(time, "last"), "first") - F.col("first")
        return F.floor(
            elapsed / (F.col("last") - F.col("first") + 1) * F.col("n_periods")
        )

    dated = join_by_frequency(
        timed.withColumn("rule_hash", F.xxhash64("rule")),
        calendars,
        "rule_hash",
        "n_periods",
    )
    periods = F.explode(F.sequence(period(F.col("start")), period(F.col("stop") - 1)))
    by_period = dated.select(*timed.columns, periods.alias("period"))
    listed = join_skewed(
        probes.withColumn("rule_hash", F.xxhash64("rule")), calendars, ["rule_hash"]
    )
    placed = materialize(
        listed.select(*probes.columns, period(F.col("at")).alias("period"))
    )
    met = join_skewed(
        placed, by_period, ["rule", "period"], _total_byte_length("rule", "list_name")
    )
    return met.filter((F.col("start") <= F.col("at")) & (F.col("at") < F.col("stop")))


def _parse_host_labels(url: str) -> Column:
    """The parts of the host, in lower case. The scheme, the user and the port are optional and ignored."""
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), r"\."), ""
    )


def _parse_path_segments(url: str) -> Column:
    """The parts of the path, with percent escapes and dot segments resolved."""

    def step(parents: Column, segment: Column) -> Column:
        above = F.slice(parents, 1, F.greatest(F.size(parents) - 1, F.lit(0)))
        below = F.array_append(parents, segment)
        return (
            F.when(segment == "..", above)
            .when(segment.isin("", "."), parents)
            .otherwise(below)
        )

    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.aggregate(F.split(decoded, "/"), F.array().cast("array<string>"), step)


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _generate_candidate_rules(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Every ending of the host with every beginning of the path, as deep as any listed rule goes."""
    label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments))
    )

    def rules_of_host(n_labels: Column) -> Column:
        ending = F.slice(labels, -n_labels, n_labels)
        return F.transform(
            segment_counts,
            lambda n_segments: _build_rule_key(
                ending, F.slice(segments, 1, n_segments)
            ),
        )

    return F.when(
        F.size(labels) > 0, F.flatten(F.transform(label_counts, rules_of_host))
    )


def _to_epoch_micros(time: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), F.lit(default))


def _total_byte_length(*texts: str) -> Column:
    return F.octet_length(F.concat_ws("", *texts))

"""Path-based channel attribution: Markov removal effects and Shapley values.

A visitor's journey is their visits in time order, each labelled with its
channel (the lower-cased source, ``(none)`` when unknown). A visitor converts
when they leave a lead; their journey then ends at the first lead and counts
the visits at or before it. Other visitors' journeys run over all their
visits and end without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, first_per_group, hot_and_other_rows, split_lookup_join
from touchline.operators.timelines import previous_values, running_sums
from touchline.sources.storage import cut_lineage

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def first_leads(leads: DataFrame) -> DataFrame:
    """Each known visitor's earliest lead time."""
    known = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    return known.groupBy("visitor_id").agg(F.min("created_at").alias("first_lead"))


def _known_visits(sessions: DataFrame) -> DataFrame:
    """Visits of known visitors at known times."""
    known = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    return known.select("visitor_id", F.col("visit_date").alias("t"), "source", "medium", "campaign")


def _channel() -> Column:
    return F.coalesce(F.lower("source"), F.lit("(none)")).alias("channel")


def channel_visits(sessions: DataFrame) -> DataFrame:
    """Visits of known visitors at known times, labelled with their channel."""
    return _known_visits(sessions).select("visitor_id", "t", _channel(), "source", "medium", "campaign")


def _with_few_leads(hot: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits of the few visitors with very many, with the first lead, which is broadcast."""
    return hot.join(F.broadcast(first_leads(leads).join(hot.select("visitor_id").distinct(), "visitor_id", "left_semi")), "visitor_id", "left")


def _until_lead(visits: DataFrame) -> DataFrame:
    """The visits of each journey, labelled with their channel and whether the visitor converts."""
    return visits.where(F.col("first_lead").isNull() | (F.col("t") <= F.col("first_lead"))).select(
        "visitor_id", "t", _channel(), "source", "medium", "campaign", F.col("first_lead").isNotNull().alias("converted")
    )


def journeys(sessions: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Journey visits: visitor_id, t, channel, tie-break columns, converted flag.

    Visitors with more than ``hot_key_rows`` visits look up their first lead by
    broadcast, so their visits stay spread over the tasks that read them.
    """
    return _until_lead(split_lookup_join(_known_visits(sessions), first_leads(leads), "visitor_id", hot_key_rows))


def _visit_order(descending: bool = False):
    """Journey order: time, then source, medium and campaign, NULLs last (or its exact reverse)."""
    cols = ("t", "source", "medium", "campaign", "channel")
    return [F.col(c).desc_nulls_first() if descending else F.col(c).asc_nulls_last() for c in cols]


def _steps_of_short_journeys(visits: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) steps, with each journey sorted by one task."""
    in_order = Window.partitionBy("visitor_id").orderBy(*_visit_order())
    neighbours = visits.select(
        F.lag("channel").over(in_order).alias("before"), "channel", F.lead("channel").over(in_order).isNull().alias("last"), "converted"
    )
    counts = neighbours.groupBy("before", "channel", "last", "converted").agg(F.count(F.lit(1)).alias("n"))
    end = F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
    entering = F.struct(F.coalesce("before", F.lit(START)).alias("from_state"), F.col("channel").alias("to_state"))
    leaving = F.struct(F.col("channel").alias("from_state"), end.alias("to_state"))
    steps = F.when(F.col("last"), F.array(entering, leaving)).otherwise(F.array(entering))
    return counts.select(F.explode(steps).alias("step"), "n").select("step.from_state", "step.to_state", "n")


def _steps_of_long_journeys(visits: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) steps, with no journey gathered in one task.

    Identical steps at one instant are first collapsed with their count (a
    run of n gives n - 1 self-steps), so an instant holds at most one row per
    distinct UTM key. Each remaining row's predecessor comes from
    :func:`touchline.operators.timelines.previous_values`, and each journey's
    last row from a partial top-1, so no window holds a whole journey.
    """
    steps = cut_lineage(
        visits.groupBy("visitor_id", "t", "source", "medium", "campaign", "channel")
        .agg(F.count(F.lit(1)).alias("n"), F.max("converted").alias("converted"))
    )
    with_prev = previous_values(steps, ["visitor_id"], "t", _visit_order(), "channel")
    repeats = steps.where(F.col("n") > 1).select(
        F.col("channel").alias("from_state"), F.col("channel").alias("to_state"), (F.col("n") - 1).alias("n")
    )
    entering = with_prev.select(
        F.coalesce(F.col("prev_channel"), F.lit(START)).alias("from_state"),
        F.col("channel").alias("to_state"),
        F.lit(1).cast("bigint").alias("n"),
    )
    last = first_per_group(steps, ["visitor_id"], _visit_order(descending=True))
    leaving = last.select(
        F.col("channel").alias("from_state"),
        F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
        F.lit(1).cast("bigint").alias("n"),
    )
    return repeats.unionByName(entering).unionByName(leaving)


def transition_counts(sessions: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Counts of (from_state, to_state) steps over all journeys.

    A visitor with up to ``hot_key_rows`` visits has them sorted by one task, in the
    shuffle that also finds the first lead. Only longer journeys are split up, which
    takes several shuffles.
    """
    hot, others = hot_and_other_rows(_known_visits(sessions), "visitor_id", hot_key_rows)
    steps = _steps_of_short_journeys(_until_lead(others.join(first_leads(leads), "visitor_id", "left")))
    if hot is not None:
        steps = steps.unionByName(_steps_of_long_journeys(_until_lead(_with_few_leads(hot, leads))))
    return steps.groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))


# The expected visits are complete once no more than this share of journeys is still under way.
UNFINISHED = 1e-15


def expected_visits(chances: DataFrame) -> DataFrame:
    """How often a journey now in ``from_state`` is expected to enter ``to_state``, its present state included.

    ``chances`` holds the chance ``p`` of every step between states of an
    absorbing chain. The expected visits are the sum of all powers of the steps
    between states that don't absorb. Each pass multiplies both the sum so far
    and the latest power by that power, which doubles the number of steps
    covered, so the passes grow with the logarithm of the longest journeys.
    """
    inner = chances.where(~F.col("to_state").isin(CONVERSION, NULL))
    states = chances.select("from_state").distinct()
    table = cut_lineage(
        states.select(F.lit(True).alias("summed"), "from_state", F.col("from_state").alias("to_state"), F.lit(1.0).alias("p"))
        .unionByName(inner.select(F.lit(False).alias("summed"), "from_state", "to_state", "p"))
    )
    while True:
        power = table.where(~F.col("summed"))
        under_way = power.groupBy("from_state").agg(F.sum("p").alias("p")).agg(F.max("p")).first()[0]
        if not under_way or under_way < UNFINISHED:
            return table.where("summed").select("from_state", "to_state", "p")
        onward = power.select(F.col("from_state").alias("via"), F.col("to_state").alias("next"), F.col("p").alias("q"))
        products = table.join(onward, F.col("to_state") == F.col("via")).select(
            "summed", "from_state", F.col("next").alias("to_state"), (F.col("p") * F.col("q")).alias("p")
        )
        added = products.unionByName(table.where("summed")).groupBy("summed", "from_state", "to_state")
        table = cut_lineage(added.agg(F.sum("p").alias("p")).where(F.col("p") > 0))


def removal_effects(counts: DataFrame) -> DataFrame:
    """Removal effect and credited conversions per channel from transition counts.

    The chain's inner states are the start and the channels; conversion and null
    absorb. Removing a channel redirects every step into it to null, which loses
    the journeys that would have reached the channel and then converted. The
    chance of ever reaching a channel is its expected visits from the start over
    those from itself. Steps from a channel to itself only delay the next step
    and are left out.
    """
    moves = counts.where(F.col("from_state") != F.col("to_state"))
    totals = moves.groupBy("from_state").agg(F.sum("n").alias("total"))
    chances = cut_lineage(moves.join(totals, "from_state").select("from_state", "to_state", (F.col("n") / F.col("total")).alias("p")))
    visits = expected_visits(chances)

    last_step = chances.where(F.col("to_state") == CONVERSION).select(F.col("from_state").alias("to_state"), F.col("p").alias("q"))
    converting = visits.join(last_step, "to_state").groupBy("from_state").agg(F.sum(F.col("p") * F.col("q")).alias("converting"))
    base = converting.where(F.col("from_state") == START).select("converting").first()
    from_start = F.sum(F.when(F.col("from_state") == START, F.col("p")))
    from_itself = F.sum(F.when(F.col("from_state") == F.col("to_state"), F.col("p")))
    reached = (
        visits.where((F.col("from_state") == START) | (F.col("from_state") == F.col("to_state")))
        .where(F.col("to_state") != START)
        .groupBy(F.col("to_state").alias("from_state"))
        .agg((from_start / from_itself).alias("reached"))
    )
    lost = F.col("reached") * F.col("converting") / F.lit(base[0] if base else None).cast("double")
    effects = cut_lineage(
        reached.join(converting, "from_state", "left").select(
            F.col("from_state").alias("channel"), F.coalesce(lost, F.lit(0.0)).alias("removal_effect")
        )
    )
    conversions = counts.where(F.col("to_state") == CONVERSION).agg(F.sum("n")).first()[0] or 0
    total = effects.agg(F.sum("removal_effect")).first()[0] or 1.0
    return effects.withColumn("credited_conversions", F.col("removal_effect") * F.lit(conversions / total))


def markov_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversions credited to channels by their removal effect in a first-order chain.

    All journeys are reduced to transition counts, one row per pair of states,
    and the chain is solved by joins and sums over that table, whatever the
    number of channels.
    """
    return removal_effects(cut_lineage(transition_counts(sessions, leads)))


def shapley_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversions credited to channels by Shapley values over touched channel sets.

    The game's worth of a channel set T is the number of converting visitors
    whose whole set of touched channels lies inside T. It is a sum of
    unanimity games, one per converting visitor, so the exact Shapley value
    gives each channel of a converting visitor's set 1/|set| of that
    conversion. Visits are reduced to each visitor's first one per channel
    before leads are joined, which decides whether the journey touched it; so a
    visitor's rows are few whatever the number of visits.
    """
    touched = channel_visits(sessions).groupBy("visitor_id", "channel").agg(F.min("t").alias("t"))
    joined = touched.join(first_leads(leads), "visitor_id", "left")
    per_visitor = (
        joined.where(F.col("first_lead").isNull() | (F.col("t") <= F.col("first_lead")))
        .groupBy("visitor_id")
        .agg(F.collect_set("channel").alias("channels"), F.max(F.col("first_lead").isNotNull()).alias("converted"))
    )
    touched = per_visitor.select(
        F.explode("channels").alias("channel"), "converted", (F.lit(1.0) / F.size("channels")).alias("share")
    )
    return touched.groupBy("channel").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("converted")).alias("converting_visitors"),
        F.sum(F.when(F.col("converted"), F.col("share")).otherwise(F.lit(0.0))).alias("shapley_conversions"),
    )


def visitor_journeys(sessions: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every paid and organic touch of converting visitors up to their first lead, numbered in order.

    A touch needs a visit time at or before the visitor's earliest lead. Ties in
    time go by lower-cased source, medium and campaign, NULLs last. Visitors with more than
    ``hot_key_rows`` touches have equal ones numbered together and then spread out again, by
    running sums over short stretches of time, so no task sorts so long a journey.
    """
    touch_type = F.when(X.in_set("medium", config.PAID_MEDIUMS), "paid").when(F.col("medium") == "organic", "organic")
    touches = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull() & touch_type.isNotNull())
    hot, others = hot_and_other_rows(touches.select("visitor_id", "visit_date", "source", "medium", "campaign"), "visitor_id", hot_key_rows)

    def before_lead(found: DataFrame) -> DataFrame:
        return found.where(F.col("visit_date") <= F.col("first_lead")).select(
            "visitor_id", "visit_date", touch_type.alias("touch_type"), F.lower("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"), F.col("first_lead").alias("converted_at"),
        )

    order = [F.col(c).asc_nulls_last() for c in ("visit_date", "utm_source", "utm_medium", "utm_campaign")]
    columns = ["visitor_id", "step", "visit_date", "touch_type", "utm_source", "utm_medium", "utm_campaign", "converted_at"]
    place = F.row_number().over(Window.partitionBy("visitor_id").orderBy(*order)).cast("bigint")
    numbered = before_lead(others.join(first_leads(leads), "visitor_id")).withColumn("step", place).select(*columns)
    if hot is None:
        return numbered
    long = before_lead(_with_few_leads(hot, leads))
    distinct = cut_lineage(long.groupBy(*long.columns).agg(F.count(F.lit(1)).alias("n")))
    summed = running_sums(distinct, ["visitor_id"], "visit_date", order, ["n"])
    steps = F.explode(F.sequence(F.col("cum_n") - F.col("n") + 1, F.col("cum_n")))
    return numbered.unionByName(summed.withColumn("step", steps).select(*columns))

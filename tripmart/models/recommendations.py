"""Hotel recommendations per traveller, based on the guests of the same hotels and cities.

The score combines two collaborative filtering signals. *Association rules* pair each hotel with
the hotels its guests first visited just before and after it; a pair with enough support becomes a
rule, "guests of this hotel also use that one". *City popularity* scores the hotels in each city the
traveller has stayed in, since a hotel is only relevant in a city they visit. Scores are smoothed
with a global popularity prior, which matters most for travellers with few stays.

Each guest counts once per hotel and pairs it with at most two others. A shared account is therefore
fully included, but neither dominates the scores nor generates all pairs of its hotels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_feed_date
from tripmart.operators.joins import join_spread, lookup
from tripmart.operators.ordering import count_before, number_rows, with_running
from tripmart.session import materialize, run_concurrently

HOTEL_KEY = ["hotel_name", "place"]
_ANTECEDENT_KEY = ["known_name", "known_place"]

# Weight of the global popularity prior, as an equivalent number of visited hotels.
PRIOR_STAYS = 6
# A pair becomes a rule if it has at least this share of its antecedent's pairs. Its count is first
# reduced by RULE_Z_SCORE standard errors, because low-support pairs can occur by chance.
MIN_RULE_CONFIDENCE = 0.01
RULE_Z_SCORE = 2


def recommend_hotels(hotels: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` hotels by score for each traveller, excluding those already visited.

    This avoids a cross join of travellers and hotels. When no rule applies, the more popular hotel
    scores higher, both within a city and across the cities a traveller has not visited. The exact
    top ``k`` therefore come either from a rule or from the top of those popularity rankings, down
    to rank ``k`` plus the number of visited hotels in the ranking.
    """
    visited_hotels = materialize(
        hotels.dropna(subset=["user_code", *HOTEL_KEY])
        .groupBy("user_code", *HOTEL_KEY)
        .agg(F.min(parse_feed_date()).alias("first_stay"))
    )
    popularity, rules = run_concurrently(
        visited_hotels.sparkSession,
        lambda: _rank_hotels_by_popularity(visited_hotels),
        lambda: _mine_association_rules(visited_hotels),
    )
    user_city_counts = materialize(
        visited_hotels.groupBy("user_code", "place")
        .agg(F.count("*").alias("used_here"))
        .withColumn("used", F.sum("used_here").over(Window.partitionBy("user_code")))
    )

    city_candidates = lookup(
        user_city_counts.withColumn(
            "city_rank", F.explode(F.expr(f"sequence(1, used_here + {k})"))
        ),
        popularity,
        ["place", "city_rank"],
    )
    global_candidates = lookup(
        user_city_counts.select("user_code", "used")
        .distinct()
        .withColumn("overall_rank", F.explode(F.expr(f"sequence(1, used + {k})"))),
        popularity,
        ["overall_rank"],
    )
    rule_candidates = lookup(
        visited_hotels.toDF("user_code", *_ANTECEDENT_KEY, "first_stay"),
        materialize(lookup(rules, popularity, HOTEL_KEY)),
        _ANTECEDENT_KEY,
    )

    # Rule-only candidates have no visit counts, so fill them from the traveller's other candidates.
    user_window = Window.partitionBy("user_code")
    visit_counts = {
        "used": F.max("used").over(user_window),
        "used_here": F.max("used_here").over(Window.partitionBy("user_code", "place")),
    }
    raw_score_sql = "coalesce(confidence, 0) + coalesce(used_here, 0) * city_share"
    score_sql = (
        f"({raw_score_sql} + {PRIOR_STAYS} * overall_share) / (used + {PRIOR_STAYS})"
    )
    return (
        city_candidates.unionByName(global_candidates, allowMissingColumns=True)
        .unionByName(rule_candidates, allowMissingColumns=True)
        .groupBy("user_code", *HOTEL_KEY)
        .agg(
            F.sum("confidence").alias("confidence"),
            *[
                F.max(name).alias(name)
                for name in (*visit_counts, "city_share", "overall_share")
            ],
        )
        .withColumns(visit_counts)
        .join(visited_hotels.hint("merge"), ["user_code", *HOTEL_KEY], "left_anti")
        .withColumn("score", F.expr(score_sql))
        .withColumn(
            "ranking",
            F.row_number().over(user_window.orderBy(F.desc("score"), *HOTEL_KEY)),
        )
        .filter(F.col("ranking") <= k)
        .select("user_code", "ranking", *HOTEL_KEY, "score")
    )


def _mine_association_rules(visited_hotels: DataFrame) -> DataFrame:
    """Return hotel-to-hotel rules whose ``confidence`` is a lower bound on the pair's share.

    An antecedent's confidences sum to under 1, so it has fewer than ``1 / MIN_RULE_CONFIDENCE``
    rules. Confidences are decimals so that their sums do not depend on row order.
    """
    visit_window = Window.partitionBy("user_code").orderBy("first_stay", *HOTEL_KEY)
    hotel = F.struct(*HOTEL_KEY)
    adjacent_hotels = F.array_compact(
        F.array(F.lag(hotel).over(visit_window), F.lead(hotel).over(visit_window))
    )
    count_lower_bound = F.col("count") - RULE_Z_SCORE * F.sqrt("count")
    confidence = count_lower_bound / F.sum("count").over(
        Window.partitionBy(*_ANTECEDENT_KEY)
    )
    return (
        visited_hotels.select(*HOTEL_KEY, adjacent_hotels)
        .toDF(*_ANTECEDENT_KEY, "beside")
        .select(*_ANTECEDENT_KEY, F.inline("beside"))
        .groupBy(*_ANTECEDENT_KEY, *HOTEL_KEY)
        .count()
        .withColumn("confidence", confidence.cast("decimal(13,12)"))
        .filter(F.col("confidence") >= MIN_RULE_CONFIDENCE)
        .drop("count")
        .transform(materialize)
    )


def _rank_hotels_by_popularity(visited_hotels: DataFrame) -> DataFrame:
    """Return each hotel's rank and share of guests, within its city and overall."""
    guest_counts = visited_hotels.groupBy(*HOTEL_KEY).agg(F.count("*").alias("guests"))
    ranked = number_rows(guest_counts, [F.desc("guests"), *HOTEL_KEY], "overall_rank")
    city_ranked = with_running(
        ranked, ["place"], ["overall_rank"], ahead=count_before()
    )
    city_guests = ranked.groupBy("place").agg(F.sum("guests").alias("city_guests"))
    return materialize(
        join_spread(city_ranked, city_guests, ["place"]).select(
            *HOTEL_KEY,
            "overall_rank",
            (F.col("ahead") + 1).alias("city_rank"),
            (F.col("guests") / F.col("city_guests")).alias("city_share"),
            (F.col("guests") / ranked.select(F.sum("guests")).scalar()).alias(
                "overall_share"
            ),
        )
    )

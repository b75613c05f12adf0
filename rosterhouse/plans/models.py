"""MLlib models for player segmentation, trophy prediction and churn risk.

The supervised models hold out a quarter of the players, selected by a hash of their tag. Only those
players are scored, so the predictions also serve as an out-of-sample evaluation.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    log1p,
    sha2,
    sqrt,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from rosterhouse.model import (
    BUILDER_VILLAGE,
    HOME_VILLAGE,
    ITEM_LISTS,
    SNAPSHOT_KEY,
    Snapshots,
)
from rosterhouse.operators.dedup import keep_first
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.plans.snapshots import members_of
from rosterhouse.runtime import checkpoint

SHARE_COLUMNS = ("troop_share", "hero_share", "spell_share", "builder_share")
# Any other role is treated as a regular member.
_RANKED_ROLES = ("leader", "deputy", "elder")
# Enough regularization for a unique solution when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def segments(members: DataFrame, num_segments: int = 6, seed: int = 7) -> DataFrame:
    """Return each player's four camp completion shares and k-means ``segment``."""
    players = checkpoint(
        _with_shares(_latest_rows(members)).select("tag", *SHARE_COLUMNS).distinct()
    )
    if players.isEmpty():
        return players.withColumn("segment", lit(0))
    features_df = players.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def predict_trophies(members: DataFrame) -> DataFrame:
    """Return each held-out player's ``trophies`` and the value ``predicted`` from progression."""
    hall_level = _null_if_negative("town_hall_level")
    exp_level = _null_if_negative("exp_level")
    features = [
        hall_level,
        hall_level * hall_level,
        exp_level,
        # Use experience as a proxy when the town hall level is missing.
        when(hall_level.isNull(), exp_level).otherwise(0),
        *(hall_level * col(share) for share in SHARE_COLUMNS),
        *map(col, SHARE_COLUMNS),
        *_engagement_features(),
    ]
    players = _with_shares(_latest_rows(members)).select(
        "tag", "trophies", _build_features(features)
    )
    scored = _predict_held_out(players.distinct(), col("trophies"), "gaussian")
    return scored.select("tag", "trophies", F.round("prediction", 1).alias("predicted"))


def predict_churn_risk(snapshots: Snapshots) -> DataFrame:
    """Return ``has_left`` and churn ``risk`` for each held-out member of a clan's first snapshot.

    Features use only data from that snapshot and the length of the clan's observation window.
    """
    observation_windows = broadcast_if_small(
        snapshots.clans.groupBy("clan_tag")
        .agg(
            F.min("snapshot_ts").alias("snapshot_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
        .where("snapshot_ts < last_ts")
    )
    features = [
        log1p((unix_seconds("last_ts") - unix_seconds("snapshot_ts")) / 3600),
        _null_if_negative("town_hall_level"),
        sqrt(_null_if_negative("trophies")),
        col("league.id").isNull(),
        *_engagement_features(),
    ]
    initial_members = snapshots.members.join(observation_windows, SNAPSHOT_KEY).select(
        "clan_tag", "tag", _build_features(features)
    )
    final_members = members_of(
        snapshots.members,
        observation_windows.selectExpr("clan_tag", "last_ts AS snapshot_ts"),
    ).selectExpr("clan_tag", "tag", "false AS has_left")
    examples = initial_members.distinct().join(
        final_members.distinct(), ["clan_tag", "tag"], "left"
    )
    scored = _predict_held_out(
        examples.fillna({"has_left": True}), col("has_left"), "binomial"
    )
    return scored.select(
        "clan_tag", "tag", "has_left", F.round("prediction", 4).alias("risk")
    )


def _latest_rows(members: DataFrame) -> DataFrame:
    """Return each player's latest row and its duplicates. Ranking skips the array columns."""
    order_by = [-unix_micros("snapshot_ts"), "clan_tag"]
    latest_keys = broadcast_if_small(
        keep_first(members, ["tag"], order_by, keep=SNAPSHOT_KEY)
    )
    return members.join(latest_keys, latest_keys.columns, "left_semi")


def _with_shares(members: DataFrame) -> DataFrame:
    """Add a completion share for each camp category: total level divided by total max level."""

    def compute_share(array_columns: Sequence[str], village: str) -> Column:
        entries = f"""filter(
            flatten(array_compact(array({", ".join(array_columns)}))),
            e -> e.village = '{village}' AND e.level IS NOT NULL AND e.max_level IS NOT NULL)"""
        return expr(f"""aggregate({entries}, struct(0L AS held, 0L AS possible),
                (t, e) -> struct(t.held + e.level AS held, t.possible + e.max_level AS possible),
                t -> if(t.possible > 0, t.held / t.possible, 0D))""")

    home_shares = [compute_share([name], HOME_VILLAGE) for name in ITEM_LISTS]
    return members.withColumns(
        dict(
            zip(
                SHARE_COLUMNS,
                [*home_shares, compute_share(ITEM_LISTS, BUILDER_VILLAGE)],
            )
        )
    )


def _null_if_negative(column: str) -> Column:
    """Cast a count or level to double, treating negative values as null."""
    return when(col(column) >= 0, col(column).cast("double"))


def _engagement_features() -> list[Column]:
    """Return log-scaled donations, mean achievement stars and the one-hot encoded clan role."""
    mean_stars = """try_divide(
        aggregate(array_compact(achievements.stars), 0D, (total, stars) -> total + stars),
        array_size(array_compact(achievements.stars)))"""
    role_flags = (col("clan_role").eqNullSafe(role) for role in _RANKED_ROLES)
    return [log1p(_null_if_negative("donations")), expr(mean_stars), *role_flags]


def _build_features(inputs: Sequence[Column]) -> Column:
    """Encode each input as a zero-filled value and a missing indicator, instead of imputing it."""
    values = array(*(value.cast("double") for value in inputs))
    pairs = transform(
        values,
        lambda value: array(coalesce(value, lit(0.0)), value.isNull().cast("double")),
    )
    return flatten(pairs).alias("features")


def _predict_held_out(examples: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a ``family`` GLM on the training split and return held-out rows with a ``prediction``."""
    examples = checkpoint(examples).withColumn("features", array_to_vector("features"))
    is_held_out = sha2("tag", 256) < "4"
    training = examples.where(~is_held_out & label.isNotNull()).select(
        "features", label.cast("double").alias("label")
    )
    held_out = examples.where(is_held_out)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return held_out.withColumn("prediction", lit(min_label or 0.0))
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(training)
    return model.transform(held_out)

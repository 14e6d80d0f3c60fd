"""Find out from the readings themselves which sensor channels exist.

A catalog written by hand ages: sensors are added, renamed or die. The readings show
what really reports. They are counted once per metric, node and tags; everything else
works on those few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.values import is_compute_node, node_id_of
from jobscope.operators.attribution import device_place
from jobscope.operators.common import join_null_safe

CHANNEL = ["metric", "node_id", "kind", "cmp", "occ", "id", "rate", "device"]

_TAGS = ["cmp", "occ", "id"]


def count_channels(readings: DataFrame) -> DataFrame:
    """``readings`` per metric, node name, tags and rate, as they were delivered."""
    return readings.groupBy("metric", "node", *_TAGS, "rate").agg(F.count(F.lit(1)).alias("readings"))


def find_channels(counts: DataFrame, catalog_rows: DataFrame, group_size: int = 15) -> DataFrame:
    """The channels behind :func:`count_channels` rows, in the columns of the flattened catalog.

    A node's reading belongs to a tagged channel if all tags are set, to a power
    channel if only the rate is, and to a single one if nothing is; other mixtures
    are no channel. A shared device counts for every node of its group that reports
    anything itself. Where a metric comes in several kinds on one node, the first of
    tagged, power, device pair, single device and plain single stays. Power keeps one
    rate: the catalogued one if it was read at all, else the commonest.
    """
    no_tags = F.coalesce(*_TAGS).isNull()
    all_tags = F.col("cmp").isNotNull() & F.col("occ").isNotNull() & F.col("id").isNotNull()
    nodes = counts.where(is_compute_node("node")).withColumn("node_id", node_id_of("node"))
    own = nodes.select(
        "metric", "node_id",
        F.when(all_tags, "tagged").when(no_tags & F.col("rate").isNotNull(), "power").when(no_tags, "single").alias("kind"),
        *_TAGS, F.when(no_tags, F.col("rate")).alias("rate"), F.lit(None).cast("string").alias("device"), "readings")

    kind, group, _ = device_place("node")
    served = nodes.select("node_id", (F.floor((F.col("node_id") - 1) / F.lit(group_size)) + 1).alias("group")).distinct()
    devices = (counts.where(kind != "").select("metric", F.col("node").alias("device"), group.alias("group"),
                                               F.when(kind == "liteon", "pair").otherwise("single").alias("kind"), "readings")
               .join(served, "group"))
    found = (own.where(F.col("kind").isNotNull()).unionByName(devices.drop("group"), allowMissingColumns=True)
             .groupBy(*CHANNEL).agg(F.sum("readings").alias("readings")))

    place = (F.when(F.col("kind") == "tagged", 1).when(F.col("kind") == "power", 2).when(F.col("kind") == "pair", 3)
             .when(F.col("device").isNotNull(), 4).otherwise(5))
    listed = (catalog_rows.where(F.col("kind") == "power")
              .select("metric", F.col("node_id").cast("long").alias("node_id"), "rate", F.lit(1).alias("listed")).distinct())
    sensor = Window.partitionBy("metric", "node_id")  # the channels of one metric on one node
    by_rate = sensor.orderBy("place", F.col("listed").desc_nulls_last(), F.col("readings").desc(), "rate")
    chosen = (join_null_safe(found, listed, ["metric", "node_id", "rate"], "left").withColumn("place", place)
              .withColumn("first", F.min("place").over(sensor)).withColumn("number", F.row_number().over(by_rate)))
    return (chosen.where((F.col("place") == F.col("first")) & ((F.col("kind") != "power") | (F.col("number") == 1)))
            .select(*CHANNEL, "readings"))


def compare_with_catalog(found: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """All channels found or listed, with ``status`` ``both``, ``found`` or ``listed``."""
    listed = catalog_rows.select(*[F.col(c).cast("long") if c == "node_id" else F.col(c) for c in CHANNEL],
                                 F.lit(0).cast("long").alias("readings"), F.lit(True).alias("listed"))
    both = found.withColumn("listed", F.lit(False)).unionByName(listed).groupBy(*CHANNEL).agg(
        F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("found"), F.sum("readings").alias("readings"))
    status = F.when(F.col("listed") & F.col("found"), "both").when(F.col("found"), "found").otherwise("listed")
    return both.select(*CHANNEL, status.alias("status"), "readings")


def catalog_entries(channels: DataFrame) -> DataFrame:
    """Channels in the catalog's own form: one row per metric and node position with a JSON entry.

    Reading the result as a catalog gives the same channels. The sides of a device
    pair follow from the order of the list, so a device whose partner never
    reported is read as side A.
    """
    key = ["metric", "node_id"]

    def nested(rows: DataFrame, keys: list[str], name: str, value: str) -> DataFrame:
        """Per ``keys``, the list of one-entry objects ``{name: value}``."""
        return rows.groupBy(*keys).agg(F.collect_list(F.create_map(name, value)).alias("held"))

    ids = (channels.where(F.col("kind") == "tagged").groupBy(*key, "cmp", "occ")
           .agg(F.sort_array(F.collect_list("id")).alias("ids")))
    cores = nested(ids, [*key, "cmp"], "occ", "ids")
    tagged = nested(cores.select(*key, "cmp", F.col("held").alias("inner")), key, "cmp", "inner").select(
        *key, F.to_json(F.struct(F.col("node_id").alias("node"), F.col("held").alias("fltr"))).alias("entry"))

    in_order = F.sort_array(F.collect_list(F.struct(F.length("device").alias("digits"), "device")))["device"]
    pairs = channels.where(F.col("kind") == "pair").groupBy(*key).agg(F.to_json(F.struct(in_order.alias("node"))).alias("entry"))
    rest = channels.where(F.col("kind").isin("power", "single")).select(*key, F.when(
        F.col("kind") == "power", F.to_json(F.struct(F.col("node_id").alias("node"), F.col("rate").alias("ts"))))
        .when(F.col("device").isNotNull(), F.to_json(F.struct(F.col("device").alias("node"))))
        .otherwise(F.to_json(F.struct(F.col("node_id").alias("node")))).alias("entry"))
    return tagged.unionByName(pairs).unionByName(rest).select(
        "metric", (F.col("node_id") - 1).cast("int").alias("node_pos"), "entry")

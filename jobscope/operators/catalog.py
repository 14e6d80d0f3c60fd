"""The sensor catalog: which channels exist on which node.

Each catalog row holds a JSON entry for one metric and node position. Kinds,
tested in order:

1. ``fltr``: a list of ``{cmp: [{occ: [ids]}]}`` objects, one channel per
   (cmp, occ, id); only the first key of each object counts (``tagged``).
2. ``ts``: power read at that sampling rate (``power``).
3. ``node`` is a list: a pair of shared devices, sides A and B (``pair``).
4. Otherwise one channel (``single``); ``node`` may name a shared device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.values import is_compute_node, node_id_of
from jobscope.operators.common import join_null_safe, small_side

CATALOG_COLUMNS = ["metric", "node_id", "kind", "cmp", "occ", "id", "rate", "device", "side"]

_FLTR = "array<map<string,array<map<string,array<string>>>>>"


def read_catalog(catalog: DataFrame) -> DataFrame:
    """Flatten catalog entries to one row per catalogued channel.

    ``node_id`` is ``node_pos + 1``. ``device`` is the entry's node when it is
    text that is not all digits (a quoted number is a compute node).
    """
    v = F.try_parse_json("entry")
    fltr = F.from_json(F.get_json_object("entry", "$.fltr"), _FLTR)
    ts = F.try_variant_get(v, "$.ts", "string")
    node_list = F.try_variant_get(v, "$.node", "array<string>")
    node_text = F.try_variant_get(v, "$.node", "string")
    base = catalog.select(
        "metric", (F.col("node_pos") + 1).cast("int").alias("node_id"),
        fltr.alias("_fltr"), ts.alias("_ts"), node_list.alias("_list"), node_text.alias("_node"))
    kind = (F.when(F.col("_fltr").isNotNull(), F.lit("tagged"))
            .when(F.col("_ts").isNotNull(), F.lit("power"))
            .when(F.col("_list").isNotNull(), F.lit("pair"))
            .otherwise(F.lit("single")))
    base = base.withColumn("kind", kind)

    # tagged: first key of each cmp object, then first key of each occ object
    cmp_entries = F.transform("_fltr", lambda m: F.element_at(F.map_entries(m), 1))
    tagged = (base.where(F.col("kind") == "tagged")
              .select("metric", "node_id", "kind", F.explode(cmp_entries).alias("_c"))
              .select("metric", "node_id", "kind", F.col("_c.key").alias("cmp"),
                      F.explode(F.transform("_c.value",
                                            lambda m: F.element_at(F.map_entries(m), 1))).alias("_o"))
              .select("metric", "node_id", "kind", "cmp", F.col("_o.key").alias("occ"),
                      F.explode("_o.value").alias("id"))
              .select("metric", "node_id", "kind", "cmp", "occ", "id",
                      F.lit(None).cast("string").alias("rate"),
                      F.lit(None).cast("string").alias("device"),
                      F.lit(None).cast("string").alias("side")))
    null = F.lit(None).cast("string")
    power = (base.where(F.col("kind") == "power")
             .select("metric", "node_id", "kind", null.alias("cmp"), null.alias("occ"),
                     null.alias("id"), F.col("_ts").alias("rate"), null.alias("device"),
                     null.alias("side")))
    pair = (base.where(F.col("kind") == "pair")
            .select("metric", "node_id", "kind", F.posexplode("_list").alias("_p", "device"))
            .select("metric", "node_id", "kind", null.alias("cmp"), null.alias("occ"),
                    null.alias("id"), null.alias("rate"), "device",
                    F.when(F.col("_p") == 0, F.lit("A")).otherwise(F.lit("B")).alias("side")))
    single = (base.where(F.col("kind") == "single")
              .select("metric", "node_id", "kind", null.alias("cmp"), null.alias("occ"),
                      null.alias("id"), null.alias("rate"),
                      F.when(~F.col("_node").rlike(r"^[0-9]+$"), F.col("_node")).alias("device"),
                      null.alias("side")))
    return tagged.unionByName(power).unionByName(pair).unionByName(single).distinct()


def _node_key(node_id_col, device_col):
    return F.coalesce(device_col, node_id_col.cast("string"))


def keep_catalogued(readings: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Readings whose metric, node and tags the catalog lists; columns unchanged.

    A compute reading needs a catalog row of its metric and node that is
    untagged, or tagged with exactly its (cmp, occ, id); a device reading needs
    a catalog row of its metric naming the device. Both cases are one
    size-checked broadcast semi join on ``(metric, node key)``.
    """
    cat = (catalog_rows
           .select("metric", _node_key(F.col("node_id"), F.col("device")).alias("_nk"),
                   (F.col("kind") == "tagged").alias("_tagged"),
                   F.col("cmp").alias("_cmp"), F.col("occ").alias("_occ"), F.col("id").alias("_id"))
           .distinct())
    cat = small_side(cat).withColumnRenamed("metric", "_cm")
    r = readings.withColumn("_rk", F.coalesce(node_id_of("node").cast("string"), F.col("node")))
    cond = ((r["metric"] == cat["_cm"]) & (r["_rk"] == cat["_nk"])
            & (~cat["_tagged"] | (r["cmp"].eqNullSafe(cat["_cmp"]) & r["occ"].eqNullSafe(cat["_occ"])
                                  & r["id"].eqNullSafe(cat["_id"]))))
    return r.join(cat, cond, "left_semi").drop("_rk")


def select_power_rate(readings: DataFrame, catalog_rows: DataFrame,
                      power_metric: str = "power") -> DataFrame:
    """Power readings at the sampling rate the node's catalog entry names."""
    rates = (catalog_rows.where(F.col("kind") == "power")
             .select(F.col("node_id").cast("bigint").alias("node_id"), "rate").distinct())
    power = (readings.where((F.col("metric") == power_metric) & is_compute_node("node"))
             .withColumn("node_id", node_id_of("node")))
    return (power.join(small_side(rates), ["node_id", "rate"], "left_semi")
            .select("seq", "node_id", "rate", "epoch_ms", "value"))


def feature_name(metric, kind, cmp, occ, id_, side):
    """Feature column name of a channel: metric, tags or device side."""
    return (F.when(kind == "tagged",
                   F.concat(metric, F.lit("#CMP_"), cmp, F.lit("#OCC_"), occ, F.lit("#ID_"), id_))
            .when(kind == "pair", F.concat(metric, F.lit("#LITEON_"), side))
            .otherwise(metric))


def name_features(catalog_rows: DataFrame) -> DataFrame:
    """Feature names of the distinct catalog channels, with names parsed back."""
    ch = catalog_rows.select("metric", "kind", "cmp", "occ", "id", "side").distinct()
    feat = feature_name(F.col("metric"), F.col("kind"), F.col("cmp"), F.col("occ"), F.col("id"),
                        F.col("side"))
    out = ch.withColumn("feature", feat)
    parsed_cmp = F.regexp_extract("feature", r"#CMP_([^#]*)", 1)
    return out.select(
        "metric", "kind", "cmp", "occ", "id", "side", "feature",
        F.substring_index("feature", "#", 1).alias("parsed_metric"),
        F.when(F.col("feature").contains("#CMP_"), parsed_cmp).alias("parsed_cmp"))


def metric_components(catalog_rows: DataFrame) -> DataFrame:
    """Distinct components of each tagged metric and their number."""
    comps = catalog_rows.where(F.col("kind") == "tagged").select("metric", "cmp").distinct()
    counts = comps.groupBy("metric").agg(F.count(F.lit(1)).cast("int").alias("components"))
    return comps.join(counts, "metric")


def catalog_channels(catalog_rows: DataFrame) -> DataFrame:
    """Channels per node: ``(node_id, metric, cmp, occ, id, rate, device, side, kind)``.

    Power entries expect both sampling rates, ``1s`` and ``1ms``.
    """
    rates = (F.when(F.col("kind") == "power", F.array(F.lit("1s"), F.lit("1ms")))
             .otherwise(F.array(F.col("rate"))))
    rows = catalog_rows.withColumn("rate", F.explode(rates))
    return rows.select(F.col("node_id").cast("bigint").alias("node_id"), "metric", "cmp", "occ",
                       "id", "rate", "device", "side", "kind").distinct()


__all__ = ["read_catalog", "keep_catalogued", "select_power_rate", "name_features",
           "metric_components", "catalog_channels", "feature_name", "join_null_safe"]

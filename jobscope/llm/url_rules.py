"""Judge URLs by rules on hosts and paths, in DataFrame functions only.

A rule names a host and the beginning of a path; it fits URLs of that host and
of its subdomains. With its labels reversed and a dot behind each, a host is a
key (``www.example.org`` is ``org.example.www.``), and all hosts under a rule's
host lie in one interval of keys, right behind the key of the rule's host.
Intervals of hosts either nest or lie apart. So one pass over the distinct hosts
and the rules' hosts in the order of their keys finds all rules that apply: it
keeps a stack of the last rule host seen of each number of labels, and those
whose key the current one starts with are still open.

The pass is cut into ranges of keys. Each range starts with the stack that the
ranges before it leave, so no task reads more than its own range, and a host
with any number of URLs is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.llm.tables import saved
from jobscope.operators.common import small_side

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RULE = "array<struct<shortness:int, host_shortness:int, path:string, rule:string, verdict:string>>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def host_key(host: Column) -> Column:
    """The labels of a host, last one first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A short list of (verdict, host, path) as the table that :func:`judge` takes."""
    named = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*named)))


def _sites(rules: DataFrame) -> DataFrame:
    """One row per host that has rules: its ``key``, number of labels, and rules.

    An empty host stands for all hosts. Of a rule that is both allowed and blocked, the block counts.
    """
    host = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER)
    rule = rules.select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rule = rule.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    whole = F.concat("host", "path")
    listed = F.collect_list(F.struct(-F.length(whole), -F.length("host"), "path", whole, "verdict")).cast(_RULE)
    return (rule.groupBy("host").agg(listed.alias("rules"))
            .select(F.when(F.col("host") == "", F.lit("")).otherwise(host_key(F.col("host"))).alias("key"),
                    F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", r"\."))).alias("labels"), "rules"))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that apply to each ``host``, longest first; hosts without any are left out."""
    sites = _sites(rules)
    levels = [r.labels for r in sites.select("labels").distinct().orderBy("labels").collect()]  # a name has few labels
    if not levels:
        return hosts.select("host", F.expr(f"CAST(array() AS {_RULE})").alias("rules")).limit(0)
    events = hosts.select("host", host_key(F.col("host")).alias("key"), F.lit(None).cast("int").alias("labels"),
                          F.lit(None).cast(_RULE).alias("rules"))
    events = events.unionByName(sites.withColumn("host", F.lit(None).cast("string")))
    ranges = saved(events.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "host-ranges")

    opened = {k: F.when(F.col("labels") == k, F.struct("key", "rules")) for k in levels}
    left = ranges.where(F.col("labels").isNotNull()).groupBy("range").agg(
        *[F.max_by(site, F.when(F.col("labels") == k, F.col("key"))).alias(f"_{k}") for k, site in opened.items()])
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left = ranges.select("range").distinct().join(left, "range", "left").select(
        F.col("range").alias("_range"), *[F.last(f"_{k}", True).over(before).alias(f"_{k}") for k in levels])

    sweep = (Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = ranges.select("*", *[F.last(site, True).over(sweep).alias(f"_own{k}") for k, site in opened.items()])
    stacked = swept.where(F.col("host").isNotNull()).join(F.broadcast(left), F.col("range") == F.col("_range"))
    stack = F.filter(F.array(*[F.coalesce(f"_own{k}", f"_{k}") for k in levels]),
                     lambda site: site.isNotNull() & F.startswith(F.col("key"), site["key"]))
    return (stacked.select("host", F.array_sort(F.flatten(F.transform(stack, lambda site: site["rules"]))).alias("rules"))
            .where(F.size("rules") > 0))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, in place of columns of the same names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The
    longest fitting rule counts, host and path together; of equally long ones
    that with the longer host. ``rule`` is its host and path, or null where
    none fits and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Every row of ``pages`` stays once,
    repeated ones too; without rules all get the default.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    unique = [f"_c{i}" for i in range(len(columns))]
    host, path = url_parts(F.col("url"))
    parted = pages.select(*[F.col(f"`{c}`").alias(u) for c, u in zip(columns, unique)],
                          host.alias("host"), path.alias("path"))
    known = rules_of_hosts(parted.select("host").distinct(), rules)
    known = small_side(known.select(F.col("host").alias("_host"), "rules"))
    fitting = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    judged = parted.join(known, F.col("host") == F.col("_host"), "left").withColumn("_rule", fitting)
    return judged.select(*[F.col(u).alias(c) for c, u in zip(columns, unique)], "host", "path",
                         F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))


def keep_allowed(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The pages whose URL is allowed, with ``host``, ``path``, ``rule`` and ``verdict``."""
    return judge(pages, rules, default).where(F.col("verdict") == "allow")

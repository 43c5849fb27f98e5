"""Allow and block rules for web addresses, found by one sorted sweep over addresses and rules.

Written with its host's labels reversed (``com.example/en/``), a rule is a prefix,
and what it covers is an interval of such keys. Intervals of prefixes nest, so
the rules that hold at a point of the sorted keys are a stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import field

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict, host, and start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _after(prefix: str) -> str:
    """The least text that is greater than all with this prefix; none is if the prefix is all last characters."""
    prefix = prefix.rstrip("\U0010ffff")
    last = ord(prefix[-1]) + 1
    return prefix[:-1] + chr(0xE000 if last == 0xD800 else last)


def borders(rules: list[tuple[str, str, str]]) -> list[tuple[str, str | None, str | None]]:
    """Where in the sorted keys the innermost rule changes: (key, rule from there on, its verdict)."""
    keyed = sorted({(".".join(reversed(host.split("."))) + path, host + path, verdict) for verdict, host, path in rules})
    out, stack = {}, []

    def close(until: str | None) -> None:
        while stack and (until is None or not until.startswith(stack[-1][0])):
            key = _after(stack.pop()[0])
            out[key] = stack[-1][1:] if stack else (None, None)

    for rule in keyed:
        close(rule[0])
        stack.append(rule)
        out[rule[0]] = rule[1:]
    close(None)
    return [(key, *rule) for key, rule in sorted(out.items())]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _borders(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(borders(rules), "key string, rule string, verdict string")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, default: str = "allow",
               url_column: str = "url", id_column: str = "page_id") -> DataFrame:
    """One row for each page: ``id, host, path, rule, verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest that fits decides (of equal ones, the first by name); where none
    does, ``rule`` is null and the verdict is ``default``.

    Each different address is judged once. It enters the sweep under its host and
    each domain above. Keys are dealt out evenly, so a frequent host fills no
    task; the rules' borders, a bounded parameter, are repeated for each part.
    A null url has an empty host and path. Repeated rows and null ids give one
    row each; no rows give none. Other columns are left out.
    """
    spark = pages.sparkSession
    host, path = host_and_path(field(url_column))
    parsed = pages.select(field(id_column).alias("id"), host.alias("host"), path.alias("path"))
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))
    points = (parsed.select("host", "path").distinct()
              .select("host", "path", F.explode(domains).alias("domain"))
              .select(F.concat("domain", "path").alias("key"), F.lit(1).alias("point"), "host", "path",
                      F.lit(None).cast("struct<rule:string,verdict:string>").alias("state"))
              .withColumn("lane", F.pmod(F.xxhash64("key", "host"), F.lit(lanes)).cast("int")))
    changes = _borders(spark, rules).select(
        "key", F.lit(0).alias("point"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
        F.struct("rule", "verdict").alias("state"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    sweep = Window.partitionBy("lane").orderBy("key", "point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    innermost = (points.unionByName(changes).withColumn("state", F.last("state", ignorenulls=True).over(sweep))
                 .where("point = 1").select("host", "path", "state.rule", "state.verdict"))
    longest = (innermost.where("rule is not null").groupBy("host", "path")
               .agg(F.min(F.struct((-F.char_length("rule")).alias("n"), "rule", "verdict")).alias("best")))
    return (parsed.join(longest, ["host", "path"], "left")
            .select("id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))

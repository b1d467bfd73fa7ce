"""Judge URLs by a list of host and path rules held in a cascade of Bloom filters."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes one filter level may take; it travels to every task with the plan.
MAX_LEVEL_BYTES = 64 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits and the number that sets its hashes apart."""

    bits: bytes
    salt: int


def _positions(key: Column, salt: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt * 64 + k)), F.lit(size * 8)) for k in range(hashes)]


def _holds(level: Level, key: Column, hashes: int) -> Column:
    """Whether all bits of ``key`` are set in the level."""
    if not level.bits:
        return F.lit(False)
    bits = F.lit(level.bits)

    def set_at(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1

    return reduce(Column.__and__, map(set_at, _positions(key, level.salt, len(level.bits), hashes)))


def _level(keys: DataFrame, salt: int, bits_per_key: int, hashes: int) -> Level:
    """Encode the distinct ``key`` values; Spark sets the bits and returns the bytes that have any."""
    n = keys.count()
    size = max(8, n * bits_per_key // 8) if n else 0
    if size > MAX_LEVEL_BYTES:
        raise ValueError(f"{n} keys need a filter of {size} bytes; at most {MAX_LEVEL_BYTES} can travel to all tasks")
    bits = bytearray(size)
    if n:
        places = keys.select(F.explode(F.array(*_positions(F.col("key"), salt, size, hashes))).alias("place"))
        for at, byte in places.groupBy(F.shiftright("place", 3)).agg(
            F.bit_or(F.expr("shiftleft(1, cast(pmod(place, 8) as int))"))
        ).collect():
            bits[at] = byte
    return Level(bytes(bits), salt)


@dataclass(frozen=True)
class Cascade:
    """Exact membership of any key of the universe it was built over.

    The first level encodes the listed keys, the second the other keys of the universe
    that the first lets through, the third the listed ones that the second holds, and so
    on. A key belongs to the list if the first level that does not hold it is an even one.
    """

    levels: tuple[Level, ...]
    hashes: int

    def member(self, key: Column) -> Column:
        inside = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            inside = F.when(_holds(self.levels[depth], key, self.hashes), inside).otherwise(F.lit(depth % 2 == 1))
        return inside


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 16, hashes: int = 6) -> Cascade:
    """Build the filters over two tables with a string column ``key``.

    The universe is filtered by the first level before anything is shuffled, so only its
    few false positives are made distinct and compared with the list.
    """
    listed = listed.filter("key is not null").select("key").distinct()
    levels = [_level(listed, 0, bits_per_key, hashes)]
    inside, outside = listed, None
    while levels[-1].bits:
        passes = _holds(levels[-1], F.col("key"), hashes)
        if outside is None:
            outside = universe.select("key").filter(passes).distinct().join(listed, "key", "left_anti")
            rest = outside
        else:
            rest = (inside if len(levels) % 2 == 0 else outside).filter(passes)
        if len(levels) % 2:
            outside = rest
        else:
            inside = rest
        levels.append(_level(rest, len(levels), bits_per_key, hashes))
    return Cascade(tuple(levels[:-1]), hashes)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty if the URL is null or has no ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each page the longest rule that fits its URL, and that rule's verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host
    and all subdomains if the URL's path starts with the rule's path. Candidate keys of a
    URL are its host's suffixes with those path prefixes whose length some rule has; a
    cascade over all candidate keys of the table tells which of them are rules, and a
    second one over the rules tells which of those block. No join and no Python runs
    over the pages.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row for every row of
    ``pages``. Where no rule fits, the rule is null and the verdict is ``default``. A null URL
    or one without ``://`` has an empty host and path. Rules with nulls are ignored; for a
    rule listed with both verdicts, block holds.
    """
    rules = rules.filter("host is not null and path is not null and verdict is not null")
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted(r[0] for r in rules.select("n").distinct().collect())
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
        lambda p: p.isNotNull(),
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    keyed = parts.withColumn("keys", F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(keys))
    listed = build_cascade(rules, keyed.select(F.explode("keys").alias("key")))
    blocking = build_cascade(rules.filter("verdict = 'block'"), rules)
    fitting = F.filter("keys", listed.member)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = keyed.select("page_id", "host", "path", longest.alias("rule"))
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocking.member(F.col("rule")), F.lit("block")).otherwise("allow")
    return judged.withColumn("verdict", verdict)

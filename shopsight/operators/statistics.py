"""Distribution statistics behind the report's charts.

Exact quantiles come from a distributed rank (range-partitioned sort plus
per-partition offsets), never from collecting a column into one task;
``approx_box_summary`` uses Spark's mergeable quantile sketch instead.
Samples are bounded (at most n rows) before any per-row window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import key_hash, norm_cdf, norm_ppf
from shopsight.operators.encoding import ordered_codes
from shopsight.operators.joins import with_scalars
from shopsight.operators.prepare import INTERACTIONS_CTE

STAT_COLUMNS = ("avg_rating", "price", "total_reviews")


def correlation_matrix(df: DataFrame, columns: tuple[str, ...] = STAT_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``.

    Each pair uses the rows where both values are present; null when fewer
    than two such rows exist or a deviation is 0.  One pass computes all
    pairs; the diagonal is exactly 1.0 and each unordered pair is computed
    once, so the matrix is symmetric.
    """
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs = F.when(both, F.col(x).cast("double"))
            ys = F.when(both, F.col(y).cast("double"))
            sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
            if x == y:
                value = F.when(sx > 0, F.lit(1.0))
            else:
                # Rounding can push a perfect correlation just past its bounds.
                value = F.when((sx > 0) & (sy > 0), F.greatest(F.lit(-1.0), F.least(
                    F.lit(1.0), F.covar_samp(xs, ys) / (sx * sy))))
            aggs.append(value.alias(f"{x}|{y}"))
    wide = df.agg(*aggs)
    cells = []
    for x in columns:
        for y in columns:
            name = f"{x}|{y}" if columns.index(x) <= columns.index(y) else f"{y}|{x}"
            cells.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                  F.col(f"`{name}`").alias("corr")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def histogram(df: DataFrame, column: str = "avg_rating", bins: int = 15) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from min to max.

    Bin b holds lo + (b-1)w <= v < lo + bw; the maximum falls in the last
    bin; when all values are equal every value is in bin 1.
    """
    v = F.col(column).cast("double")
    bounds = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    guess = F.floor((v - F.col("_lo")) / width) + 1

    def lower(b):
        return F.col("_lo") + (b - 1) * width

    fixed = (
        F.when(v < lower(guess), guess - 1)
        .when(v >= lower(guess + 1), guess + 1)
        .otherwise(guess)
    )
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    binned = with_scalars(df.filter(v.isNotNull()), bounds).select(
        b.cast("int").alias("bin"), "_lo", "_hi"
    )
    counted = binned.groupBy("bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return counted.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("_lo") + F.col("bin") * w).alias("upper"),
        "count",
    )


def _positions(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` with their 0-based sorted position."""
    values = df.filter(F.col(column).isNotNull()).select(
        F.col(column).cast("double").alias("value"), F.col("product_id")
    )
    return ordered_codes(values, [F.col("value"), F.col("product_id")], "pos")


def exact_quartiles(df: DataFrame, column: str) -> DataFrame:
    """One row: n, q1, median and q3 of ``column`` by linear interpolation
    at position (n - 1) * p of the sorted non-null values."""
    ranked = _positions(df, column)
    n = ranked.agg(F.count(F.lit(1)).alias("n"))
    picks = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        at = (F.col("n") - 1) * F.lit(p)
        picks += [
            F.struct(F.lit(name).alias("q"), F.floor(at).alias("pos"),
                     (F.lit(1.0) - (at - F.floor(at))).alias("w")),
            F.struct(F.lit(name).alias("q"), F.ceil(at).alias("pos"),
                     (at - F.floor(at)).alias("w")),
        ]
    wanted = n.filter(F.col("n") > 0).select(F.explode(F.array(*picks)).alias("p")).select("p.*")
    hits = ranked.join(F.broadcast(wanted), "pos")
    weighted = hits.groupBy("q").agg(F.sum(F.col("value") * F.col("w")).alias("v"))
    wide = weighted.groupBy().pivot("q", ["q1", "median", "q3"]).agg(F.first("v"))
    return with_scalars(n, wide)


def _whiskers(df: DataFrame, column: str, quart: DataFrame, name: str) -> DataFrame:
    v = F.col(column).cast("double")
    fences = quart.select(
        "*",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    agg = with_scalars(df.filter(v.isNotNull()), fences).agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
    )
    return with_scalars(fences, agg).select(
        F.lit(name).alias("column"), F.col("n").cast("bigint").alias("n"),
        F.col("q1").cast("double").alias("q1"), F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"), F.col("iqr").cast("double").alias("iqr"),
        F.col("lower_whisker").cast("double").alias("lower_whisker"),
        F.col("upper_whisker").cast("double").alias("upper_whisker"),
    )


def box_summary(df: DataFrame, columns: tuple[str, ...] = ("avg_rating", "price")
                ) -> DataFrame:
    """Exact quartiles and Tukey whiskers (1.5 IQR) per column."""
    parts = [_whiskers(df, c, exact_quartiles(df, c), c) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_box_summary(df: DataFrame, columns: tuple[str, ...] = ("avg_rating", "price"),
                       accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most 1 / ``accuracy`` of n, and whiskers.

    ``percentile_approx`` merges per-task sketches, so its memory does not
    grow with the data.  n is exact.
    """
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        quart = df.agg(
            F.count(v).alias("n"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("qs"),
        ).select("n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
        parts.append(_whiskers(df, c, quart, c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outliers(df: DataFrame, columns: tuple[str, ...] = ("price", "total_reviews"),
             k: float = 1.5) -> DataFrame:
    """Products whose value lies outside q1 - k*iqr .. q3 + k*iqr."""
    parts = []
    for c in columns:
        fences = exact_quartiles(df, c).select(
            (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_low"),
            (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_high"),
        )
        v = F.col(c).cast("double")
        side = F.when(v < F.col("_low"), "low").when(v > F.col("_high"), "high")
        parts.append(
            with_scalars(df.filter(v.isNotNull()), fences)
            .select("product_id", F.lit(c).alias("column"), v.alias("value"), side.alias("side"))
            .filter(F.col("side").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density(df: DataFrame, column: str = "price", points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``column`` on an even grid over its range.

    Bandwidth by Silverman's rule, 0.9 * min(s, iqr / 1.34) * n^(-1/5),
    falling back to s when that minimum is 0.  Each value contributes to
    every grid point inside its own task, and the per-point sums are
    partial aggregates, so only points x tasks rows are shuffled.
    """
    v = F.col(column).cast("double")
    quart = exact_quartiles(df, column)
    moments = df.agg(F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi"))
    spread = F.least(F.col("s"), (F.col("q3") - F.col("q1")) / 1.34)
    h = F.when(spread > 0, 0.9 * spread * F.pow(F.col("n"), -0.2)).otherwise(
        0.9 * F.col("s") * F.pow(F.col("n"), -0.2))
    params = with_scalars(quart, moments).select("n", "lo", "hi", h.alias("h")).filter(
        (F.col("n") >= 2) & (F.col("h") > 0)
    )
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    x = F.col("lo") + F.col("point") * step
    contrib = with_scalars(df.filter(v.isNotNull()), params).select(
        v.alias("_v"), "n", "lo", "hi", "h", grid
    )
    z = (x - F.col("_v")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    summed = contrib.groupBy("point", "n", "lo", "hi", "h").agg(F.sum(kernel).alias("_k"))
    return summed.select(
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.col("_k") / (F.col("n") * F.col("h"))).alias("density"),
    )


def sample_n(df: DataFrame, key: str = "product_id", n: int = 1000, seed: int = 42
             ) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a hash of ``key``, repeatably.

    ``orderBy(...).limit(n)`` keeps n rows per task before the merge.
    """
    return df.orderBy(key_hash(seed, key), F.col(key)).limit(n)


def systematic_sample(df: DataFrame, column: str = "price", n: int = 1000) -> DataFrame:
    """Every (m div n)-th sorted non-null value, at most n of them.

    When m < 2n this keeps the lowest n values and cuts the upper tail;
    the normality plots are defined on exactly this sample.
    """
    ranked = _positions(df, column)
    m = ranked.agg(F.count(F.lit(1)).alias("m"))
    step = F.when(F.col("m") <= n, F.lit(1)).otherwise(F.floor(F.col("m") / n))
    kept = with_scalars(ranked, m.select(step.alias("_step"))).filter(
        (F.col("pos") % F.col("_step") == 0) & (F.col("pos") / F.col("_step") < n)
    )
    return kept.select(
        (F.col("pos") / F.col("_step")).cast("int").alias("position"), "value"
    )


def qq_points(sample: DataFrame) -> DataFrame:
    """Normal Q-Q points of a bounded sample (``position``, ``value``)."""
    w = Window.orderBy("value", "position")
    ranked = sample.select("value", F.row_number().over(w).alias("i"),
                           F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    p = (F.col("i") - 0.5) / F.col("n")
    return ranked.filter(F.col("n") > 2).select(
        F.col("i").cast("int").alias("i"), norm_ppf(p).alias("theoretical"),
        F.col("value").alias("sample"),
    )


def pp_points(sample: DataFrame) -> DataFrame:
    """Normal P-P points of a bounded sample, using its mean and sample
    deviation."""
    w = Window.orderBy("value", "position")
    whole = Window.partitionBy()
    ranked = sample.select(
        "value", F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.avg("value").over(whole).alias("m"),
        F.stddev_samp("value").over(whole).alias("s"),
    )
    return ranked.filter((F.col("n") > 2) & (F.col("s") > 0)).select(
        F.col("i").cast("int").alias("i"),
        (F.col("i") / F.col("n")).alias("empirical"),
        norm_cdf((F.col("value") - F.col("m")) / F.col("s")).alias("theoretical"),
    )


# Reference SQL (DuckDB).  The normal distribution functions are written
# out from the same coefficients as the Spark expressions.
def _sql_poly(x: str, coefs: tuple[float, ...]) -> str:
    acc = repr(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = f"(({acc}) * ({x}) + {c!r})"
    return acc


def _sql_norm_cdf(z: str) -> str:
    from shopsight.functions import columns as c

    x = f"(abs({z}) / {2.0 ** 0.5!r})"
    near, mid, far = (f"({_sql_poly(v, top)}) / ({_sql_poly(v, bottom)})" for v, (top, bottom) in (
        (f"({x} * {x})", c._CODY_ERF), (x, c._CODY_MID), (f"(1.0 / ({x} * {x}))", c._CODY_FAR)))
    tail = (f"(CASE WHEN {x} <= 0.46875 THEN 1.0 - {x} * {near} "
            f"WHEN {x} <= 4.0 THEN exp(-{x} * {x}) * {mid} "
            f"ELSE exp(-{x} * {x}) / {x} * ({c._ROOT_PI!r} - {far} / ({x} * {x})) END)")
    return f"(CASE WHEN ({z}) >= 0 THEN 1.0 - {tail} / 2 ELSE {tail} / 2 END)"


def _sql_norm_ppf(p: str) -> str:
    from shopsight.functions import columns as c

    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    central = f"({q} * {_sql_poly(rc, c._AS241_A)} / {_sql_poly(rc, c._AS241_B)})"
    r = f"sqrt(-ln(least({p}, 1.0 - ({p}))))"
    near = (f"({_sql_poly(f'({r} - 1.6)', c._AS241_C)} / "
            f"{_sql_poly(f'({r} - 1.6)', c._AS241_D)})")
    far = (f"({_sql_poly(f'({r} - 5.0)', c._AS241_E)} / "
           f"{_sql_poly(f'({r} - 5.0)', c._AS241_F)})")
    tail = f"(CASE WHEN {r} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"(CASE WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


STATS_CTE = """,
stats AS (
  SELECT product_id, avg(rating)::DOUBLE AS avg_rating, max(price) AS price,
         CAST(count(*) AS BIGINT) AS total_reviews
  FROM interactions GROUP BY product_id)"""


def _box_sql(col: str) -> str:
    return f"""SELECT '{col}' AS "column", CAST(count(v) AS BIGINT) AS n, q1, median, q3,
  q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM (SELECT CAST({col} AS DOUBLE) AS v FROM stats WHERE {col} IS NOT NULL) vals,
     (SELECT quantile_cont(CAST({col} AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST({col} AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST({col} AS DOUBLE), 0.75) AS q3 FROM stats) qs
GROUP BY q1, median, q3"""


def _corr_sql(x: str, y: str) -> str:
    if x == y:
        value = (f"CASE WHEN stddev_samp(CAST({x} AS DOUBLE)) > 0 THEN 1.0 END")
    else:
        a, b = sorted((x, y), key=("avg_rating", "price", "total_reviews").index)
        value = (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 AND "
                 f"stddev_samp(CAST({b} AS DOUBLE)) > 0 THEN "
                 f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
                 f"(stddev_samp(CAST({a} AS DOUBLE)) * stddev_samp(CAST({b} AS DOUBLE))) END")
    return (f"SELECT '{x}' AS x, '{y}' AS y, {value} AS corr FROM stats "
            f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL")


CORRELATION_MATRIX_SQL = ("WITH " + INTERACTIONS_CTE + STATS_CTE + "\n" + "\nUNION ALL\n".join(
    _corr_sql(x, y) for x in STAT_COLUMNS for y in STAT_COLUMNS))

HISTOGRAM_SQL = "WITH " + INTERACTIONS_CTE + STATS_CTE + """,
b AS (SELECT min(avg_rating) AS lo, max(avg_rating) AS hi,
             (max(avg_rating) - min(avg_rating)) / 15 AS w FROM stats),
g AS (SELECT s.avg_rating AS v, b.lo, b.w,
             floor((s.avg_rating - b.lo) / b.w) + 1 AS guess FROM stats s, b),
f AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(greatest(
          CASE WHEN v < lo + (guess - 1) * w THEN guess - 1
               WHEN v >= lo + guess * w THEN guess + 1 ELSE guess END, 1), 15) END AS bin,
          lo, w FROM g)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
       CAST(count(*) AS BIGINT) AS count
FROM f GROUP BY bin, lo, w"""

BOX_SUMMARY_SQL = ("WITH " + INTERACTIONS_CTE + STATS_CTE + "\n" + _box_sql("avg_rating")
                   + "\nUNION ALL\n" + _box_sql("price"))

OUTLIERS_SQL = "WITH " + INTERACTIONS_CTE + STATS_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT product_id, '{c}' AS "column", CAST({c} AS DOUBLE) AS value,
  CASE WHEN {c} < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM stats, (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1,
                    quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM stats) qs
WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)"""
    for c in ("price", "total_reviews"))

DENSITY_SQL = "WITH " + INTERACTIONS_CTE + STATS_CTE + """,
vals AS (SELECT price AS v FROM stats WHERE price IS NOT NULL),
p AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals),
h AS (SELECT n, lo, hi,
        CASE WHEN least(s, iqr / 1.34) > 0 THEN 0.9 * least(s, iqr / 1.34) * pow(n, -0.2)
             ELSE 0.9 * s * pow(n, -0.2) END AS h FROM p),
grid AS (SELECT range AS point FROM range(100))
SELECT CAST(point AS INTEGER) AS point, lo + point * (hi - lo) / 99 AS x,
       sum(exp(-0.5 * pow((lo + point * (hi - lo) / 99 - v) / h, 2)) / sqrt(2 * pi()))
         / (n * h) AS density
FROM grid, h, vals WHERE n >= 2 AND h > 0
GROUP BY point, lo, hi, n, h"""

SAMPLE_N_SQL = "WITH " + INTERACTIONS_CTE + STATS_CTE + """
SELECT product_id, avg_rating, price, total_reviews FROM stats
ORDER BY CAST('0x' || substr(md5('42:' || CAST(product_id AS VARCHAR)), 1, 8) AS BIGINT),
         product_id
LIMIT 1000"""

SYSTEMATIC_CTE = INTERACTIONS_CTE + STATS_CTE + """,
sorted AS (SELECT CAST(price AS DOUBLE) AS value,
                  row_number() OVER (ORDER BY price, product_id) - 1 AS pos
           FROM stats WHERE price IS NOT NULL),
m AS (SELECT count(*) AS m FROM sorted),
step AS (SELECT CASE WHEN m <= 1000 THEN 1 ELSE m // 1000 END AS step FROM m),
systematic AS (SELECT CAST(pos // step AS INTEGER) AS position, value
               FROM sorted, step WHERE pos % step = 0 AND pos // step < 1000)"""

SYSTEMATIC_SAMPLE_SQL = f"WITH {SYSTEMATIC_CTE} SELECT position, value FROM systematic"

QQ_POINTS_SQL = f"""WITH {SYSTEMATIC_CTE},
r AS (SELECT value, row_number() OVER (ORDER BY value, position) AS i,
             count(*) OVER () AS n FROM systematic)
SELECT CAST(i AS INTEGER) AS i, {_sql_norm_ppf('(i - 0.5) / n')} AS theoretical,
       value AS sample
FROM r WHERE n > 2"""

PP_POINTS_SQL = f"""WITH {SYSTEMATIC_CTE},
r AS (SELECT value, row_number() OVER (ORDER BY value, position) AS i,
             count(*) OVER () AS n, avg(value) OVER () AS m,
             stddev_samp(value) OVER () AS s FROM systematic)
SELECT CAST(i AS INTEGER) AS i, i / n AS empirical,
       {_sql_norm_cdf('(value - m) / s')} AS theoretical
FROM r WHERE n > 2 AND s > 0"""

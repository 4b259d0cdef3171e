"""Column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(seed: int, *keys: Column | str) -> Column:
    """Repeatable 32-bit hash of ``seed`` and ``keys``.

    The value of the first eight lower-case hex digits of
    ``md5('<seed>:<key1>:<key2>...')``, as a bigint in [0, 2**32).  It
    depends only on the key values, never on partitioning or row order,
    so splits and samples built on it are stable across runs and engines.
    """
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero.

    Spark's ``round`` on doubles rounds the value's shortest decimal form
    half up, which is what a reader of the printed number expects.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale)


# Cody (1969), rational approximations of erf and erfc, coefficients lowest
# order first.  ERF: numerator and denominator in x^2 of erf(x) / x up to
# 0.46875; MID: in x of exp(x^2) erfc(x) up to 4; FAR: in 1 / x^2, beyond.
_CODY_ERF = ((3209.37758913846947, 377.485237685302021, 113.864154151050156,
              3.16112374387056560, 0.185777706184603153),
             (2844.23683343917062, 1282.61652607737228, 244.024637934444173,
              23.6012909523441209, 1.0))
_CODY_MID = ((1230.33935479799725, 2051.07837782607147, 1712.04761263407058,
              881.952221241769090, 298.635138197400131, 66.1191906371416295,
              8.88314979438837594, 0.564188496988670089, 2.15311535474403846e-8),
             (1230.33935480374942, 3439.36767414372164, 4362.61909014324716,
              3290.79923573345963, 1621.38957456669019, 537.181101862009858,
              117.693950891312499, 15.7449261107098347, 1.0))
_CODY_FAR = ((6.58749161529837803e-4, 0.0160837851487422766, 0.125781726111229246,
              0.360344899949804439, 0.305326634961232344, 0.0163153871373020978),
             (0.00233520497626869185, 0.0605183413124413191, 0.527905102951428412,
              1.87295284992346047, 2.56852019228982242, 1.0))
_ROOT_PI = 0.56418958354775628695  # 1 / sqrt(pi)


def norm_cdf(z: Column) -> Column:
    """Standard normal cumulative probability of ``z`` as column arithmetic.

    Accurate to double precision relative to the value, in both tails.
    """
    x = F.abs(z) / F.lit(2.0**0.5)
    inverse = F.lit(1.0) / (x * x)
    tail = F.when(
        x <= 0.46875, F.lit(1.0) - x * _poly(x * x, _CODY_ERF[0]) / _poly(x * x, _CODY_ERF[1]),
    ).when(
        x <= 4.0, F.exp(-x * x) * _poly(x, _CODY_MID[0]) / _poly(x, _CODY_MID[1]),
    ).otherwise(F.exp(-x * x) / x * (F.lit(_ROOT_PI) - inverse * _poly(inverse, _CODY_FAR[0])
                                     / _poly(inverse, _CODY_FAR[1])))
    return F.when(z >= 0, F.lit(1.0) - tail / 2).otherwise(tail / 2)


# Wichura (1988), algorithm AS 241 (PPND16): rational approximations of the
# normal quantile, coefficients lowest order first.  A / B: numerator and
# denominator for the central region |p - 0.5| <= 0.425; C / D: tail with
# r = sqrt(-log(min(p, 1 - p))) <= 5; E / F: tail with r > 5.
_AS241_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
            13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
            33430.575583588128105, 2509.0809287301226727)
_AS241_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
            21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
            5226.495278852545925)
_AS241_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
            3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
            0.0227238449892691845833, 7.7454501427834140764e-4)
_AS241_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
            0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
            1.05075007164441684324e-9)
_AS241_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
            0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
            2.71155556874348757815e-5, 2.01033439929228813265e-7)
_AS241_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
            7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
            2.04426310338993978564e-15)


def _poly(x: Column, coefs: tuple[float, ...]) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of probability ``p`` in (0, 1).

    Wichura's AS 241 (1988) as column arithmetic, about 16 significant
    digits; null outside (0, 1).
    """
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _AS241_A) / _poly(r_central, _AS241_B)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(r - F.lit(1.6), _AS241_C) / _poly(r - F.lit(1.6), _AS241_D)
    far = _poly(r - F.lit(5.0), _AS241_E) / _poly(r - F.lit(5.0), _AS241_F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(F.abs(q) <= 0.425, central)
        .otherwise(signed_tail)
    )

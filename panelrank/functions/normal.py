"""Column expressions for the standard normal distribution."""

from panelrank.functions.scalars import polynomial

# Wichura's (1988) rational approximations of the quantile function, constant term first: one
# for probabilities within 0.425 of 0.5, one for the tails and one for the far tails.
CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

# Abramowitz and Stegun 26.2.17: approximates the upper tail probability to within 7.5e-8.
TAIL_AREA_SCALE = 0.2316419
TAIL_AREA_COEFFICIENTS = (
    0.0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def normal_quantile(probability: str, output_column: str) -> list[dict[str, str]]:
    """Build ``derive_columns`` layers that add the standard normal quantile of ``probability`` as ``output_column``."""
    offset = f"({probability} - 0.5D)"
    is_central = f"abs({offset}) <= 0.425D"
    argument = f"if({is_central}, 0.180625D - {offset} * {offset}, _depth - if(_depth <= 5, 1.6D, 5D))"
    tail = f"if(_depth <= 5, {_rational_function(TAIL_COEFFICIENTS, '_argument')}, {_rational_function(FAR_TAIL_COEFFICIENTS, '_argument')})"
    return [
        {
            "_depth": f"if({is_central}, 0D, sqrt(-ln(least({probability}, 1 - {probability}))))"
        },
        {"_argument": f"coalesce({argument}, double('nan'))"},
        {
            output_column: f"if({is_central}, {offset} * {_rational_function(CENTRAL_COEFFICIENTS, '_argument')}, sign({offset}) * {tail})"
        },
    ]


def normal_upper_tail(z: str) -> str:
    """Return the probability that a standard normal variable exceeds ``z`` (the survival function)."""
    series = polynomial(
        TAIL_AREA_COEFFICIENTS, f"(1 / (1 + {TAIL_AREA_SCALE}D * abs({z})))"
    )
    tail_area = f"(exp(-{z} * {z} / 2) / sqrt(2 * pi()) * {series})"
    return f"if({z} >= 0, {tail_area}, 1 - {tail_area})"


def _rational_function(
    coefficients: tuple[tuple[float, ...], tuple[float, ...]], x: str
) -> str:
    numerator, denominator = coefficients
    return f"{polynomial(numerator, x)} / {polynomial(denominator, x)}"

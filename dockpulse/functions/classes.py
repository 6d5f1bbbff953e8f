"""Weather classes and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.config import CLASSES, WeatherClasses


def rain_class(rain: Column, classes: WeatherClasses = CLASSES) -> Column:
    """Rainy when rain > 0, else dry; null rain is dry."""
    return F.when(rain > 0, F.lit(classes.rainy)).otherwise(F.lit(classes.dry))


def temperature_class(temp: Column, classes: WeatherClasses = CLASSES) -> Column:
    """Cold below the low bound, mild between the bounds inclusive, else warm (null is warm)."""
    return (
        F.when(temp < classes.cold_below, F.lit(classes.cold))
        .when(temp.between(classes.cold_below, classes.warm_above), F.lit(classes.mild))
        .otherwise(F.lit(classes.warm))
    )


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round on the decimal value, ties away from zero (1.005 gives 1.01), as a double.

    Rounding the double directly would round 1.005 down, since its binary value
    lies just below; going through decimal(38,10) keeps the written digits.
    """
    return F.round(x.cast("decimal(38,10)"), places).cast("double")

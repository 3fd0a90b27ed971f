"""Classification of free-text fuel descriptions into fuel families."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.functions.text import trim
from gridledger.vocabulary import FUEL_KEYWORDS, OTHER_FUEL, UNKNOWN_FUEL


def fuel_family(fuel: ColumnOrName) -> Column:
    """Return the first fuel family with a keyword anywhere in the text, ignoring case.

    ``Waste Coal Mine Gas`` maps to bioenergy and ``Coal Seam Gas`` to gas. Null or blank values map
    to ``unknown``, and values with no matching keyword to ``other``.
    """
    text = F.lower(fuel)
    family_expr = F.when(F.isnull(fuel), UNKNOWN_FUEL)
    for family, keywords in FUEL_KEYWORDS.items():
        for keyword in keywords:
            family_expr = family_expr.when(text.contains(keyword), family)
    return family_expr.when(trim(text).isin("", "nan"), UNKNOWN_FUEL).otherwise(
        OTHER_FUEL
    )

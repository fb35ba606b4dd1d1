"""Brazilian state code to macro-region."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five macro-regions and their state codes.
REGION_STATES = {
    "Sudeste": ["SP", "RJ", "MG", "ES"],
    "Sur": ["PR", "SC", "RS"],
    "Nordeste": ["BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"],
    "Centro-Oeste": ["GO", "MT", "MS", "DF"],
    "Norte": ["AM", "RR", "AP", "PA", "TO", "RO", "AC"],
}
# Label for a state outside the table, a null state or an untrimmed code.
UNKNOWN_REGION = "Desconocido"

_STATE_TO_REGION = {s: r for r, states in REGION_STATES.items() for s in states}


def state_to_region(state: Column) -> Column:
    """Region of an exact two-letter state code, else ``Desconocido``.

    The lookup is a literal map evaluated inside generated code; no join.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(_STATE_TO_REGION.items())])
    return F.coalesce(F.try_element_at(lookup, state), F.lit(UNKNOWN_REGION))

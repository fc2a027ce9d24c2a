"""Column expressions that read one flight offer held as a VARIANT.

VARIANT keeps the difference between a missing key (SQL NULL from
``try_variant_get(..., 'variant')``) and an explicit JSON null (a variant
null), which decides whether an offer is kept.  Every expression here is
built from a Column, so the same rules work on exploded rows and inside
higher-order functions such as ``filter(data, o -> ...)``.

An offer is kept when it is an object whose first itinerary has a
non-empty ``segments`` array, whose first segment's ``departure`` and last
segment's ``arrival`` are objects holding ``iataCode`` and ``at``, whose
first segment holds ``carrierCode``, whose ``price`` is an object holding
``currency`` and a ``grandTotal`` that reads as a finite decimal under
10^10 after rounding half up to cents, and whose itinerary duration is
absent, null or text in which every ``H`` or ``M`` present follows a digit.
Only the first itinerary is read.  Present keys holding null stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfare.functions.expressions import duration_minutes, duration_readable
from skyfare.schemas import PRICE

REASONS = ("not_object", "no_itinerary", "no_segments", "bad_departure", "bad_arrival", "no_carrier",
           "bad_duration", "no_price", "bad_price", "no_currency")


def vget(v: Column, path: str, dtype: str = "variant") -> Column:
    return F.try_variant_get(v, path, dtype)


def present(v: Column, path: str) -> Column:
    """The key at ``path`` exists (its value may be JSON null)."""
    return vget(v, path).isNotNull()


def variant_kind(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(variant_kind(v).startswith("OBJECT"), F.lit(False))


def parse_price(text: Column) -> Column:
    """Text or number to DECIMAL(12,2), half up; NULL unless finite and under 10^10."""
    return F.trim(text).try_cast(PRICE)


STAGE1 = ("o", "itin", "segs", "price")
STAGE2 = ("first", "last", "n_segments", "duration", "price_total")


def stage1(o: Column) -> dict[str, Column]:
    """The costly extractions of an offer, to be computed once per offer."""
    return {
        "o": o,
        "itin": vget(o, "$.itineraries[0]"),
        "segs": vget(o, "$.itineraries[0].segments", "array<variant>"),
        "price": vget(o, "$.price"),
    }


def stage2(p) -> dict[str, Column]:
    """Extractions that read the stage-1 parts."""
    return {
        "first": F.try_element_at(p("segs"), F.lit(1)),
        "last": F.try_element_at(p("segs"), F.lit(-1)),
        "n_segments": F.coalesce(array_length(p("segs")), F.lit(0)),
        "duration": vget(p("itin"), "$.duration"),
        "price_total": parse_price(vget(p("o"), "$.price.grandTotal", "string")),
    }


class Offer:
    """The keep/reject verdict and fields of one offer, from its staged parts.

    ``part(name)`` returns the column holding a stage-1 or stage-2 part;
    use ``staged_offers`` on a DataFrame or ``staged_array`` on an array of
    offers so that each costly part is computed once.
    """

    def __init__(self, part):
        self.p = part

    def _duration_ok(self) -> Column:
        d = self.p("duration")
        text = F.when(variant_kind(d) == "STRING", vget(d, "$", "string"))
        return F.when(d.isNull() | F.is_variant_null(d), F.lit(True)) \
                .otherwise(text.isNotNull() & duration_readable(text))

    def reason(self) -> Column:
        """NULL for a kept offer, else the first rule it breaks."""
        p = self.p
        o = p("o")
        not_object = o.isNull() | F.is_variant_null(o) | ~is_object(o)
        first, last = p("first"), p("last")
        return (
            F.when(p("itin").isNull(), F.when(not_object, "not_object").otherwise("no_itinerary"))
            .when(p("n_segments") <= 0, "no_segments")
            .when(~(present(first, "$.departure.iataCode") & present(first, "$.departure.at")), "bad_departure")
            .when(~(present(last, "$.arrival.iataCode") & present(last, "$.arrival.at")), "bad_arrival")
            .when(~present(first, "$.carrierCode"), "no_carrier")
            .when(~self._duration_ok(), "bad_duration")
            .when(p("price").isNull() | F.is_variant_null(p("price")), "no_price")
            .when(~present(o, "$.price.currency"),
                  F.when(is_object(p("price")), "no_currency").otherwise("no_price"))
            .when(p("price_total").isNull(), "bad_price")
        )

    def kept(self) -> Column:
        return self.reason().isNull()

    def fields(self) -> dict[str, Column]:
        """The normalized columns (without ``collected_at``), in output order."""
        p = self.p
        return {
            "origin_iata": vget(p("first"), "$.departure.iataCode", "string"),
            "destination_iata": vget(p("last"), "$.arrival.iataCode", "string"),
            "departure_time": vget(p("first"), "$.departure.at", "string"),
            "arrival_time": vget(p("last"), "$.arrival.at", "string"),
            "carrier_code": vget(p("first"), "$.carrierCode", "string"),
            "validating_airline_code": vget(p("o"), "$.validatingAirlineCodes[0]", "string"),
            "stops": (p("n_segments") - 1).cast("int"),
            "duration_minutes": duration_minutes(vget(p("duration"), "$", "string")),
            "price_total": p("price_total"),
            "currency": vget(p("o"), "$.price.currency", "string"),
        }

    def connections(self) -> Column:
        """Distinct arrival codes of every segment but the last, where the code is text."""
        segs = self.p("segs")
        inner = F.slice(segs, 1, F.greatest(self.p("n_segments") - 1, F.lit(0)))
        codes = F.transform(inner, lambda s: F.when(
            variant_kind(vget(s, "$.arrival.iataCode")) == "STRING", vget(s, "$.arrival.iataCode", "string")))
        return F.array_distinct(F.filter(codes, lambda c: c.isNotNull()))


def staged_offers(df, offer_col: str = "o"):
    """Add the stage-1 then stage-2 parts of ``offer_col`` as columns; returns (df, Offer)."""
    names = {k: f"_{k}" for k in (*STAGE1, *STAGE2)}
    s1 = stage1(F.col(offer_col))
    df = df.select("*", *[v.alias(names[k]) for k, v in s1.items() if k != "o"])

    def col(k):
        return F.col(offer_col) if k == "o" else F.col(names[k])

    df = df.select("*", *[v.alias(names[k]) for k, v in stage2(col).items()])
    return df, Offer(col)


def staged_array(offers: Column) -> Column:
    """An array of offers turned into an array of structs of their staged parts."""
    first = F.transform(offers, lambda o: F.struct(*[v.alias(k) for k, v in stage1(o).items()]))
    return F.transform(first, lambda s: F.struct(
        *[s[k].alias(k) for k in STAGE1], *[v.alias(k) for k, v in stage2(lambda k: s[k]).items()]))


def array_length(arr: Column) -> Column:
    """Length of an array; NULL (never -1) for a NULL array."""
    return F.when(arr.isNotNull(), F.size(arr))


def kept_count(offers: Column) -> Column:
    """Number of kept offers in an ``array<variant>``; NULL for a NULL array."""
    return array_length(F.filter(staged_array(offers), lambda s: Offer(lambda k: s[k]).kept()))


def distinct_count(offers: Column) -> Column:
    """Number of distinct elements, equal when equal as JSON values (keys are stored sorted)."""
    return array_length(F.array_distinct(F.transform(offers, lambda o: F.to_json(o))))

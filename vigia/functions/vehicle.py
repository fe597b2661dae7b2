"""Vehicle description expressions: make and model split, and make aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_and_model(c: Column | str) -> tuple[Column, Column]:
    """Split ``MAKE/MODEL`` text, case-sensitively.

    After a leading ``I/`` (imported) the make is the next space-separated word
    and the model the rest; after ``H/`` the make is the next word and the model
    everything after the first ``/``. Otherwise the make is the text before the
    first ``/`` (all of it if none) and the model the text after it.
    """
    d = F.col(c) if isinstance(c, str) else c
    rest = F.substring(d, 3, 1 << 30)
    words = F.split(rest, " ", 2)
    after_slash = F.get(F.split(d, "/", 2), 1)
    imported = F.startswith(d, F.lit("I/"))
    homologated = F.startswith(d, F.lit("H/"))
    make = (F.when(imported | homologated, F.get(words, 0))
            .otherwise(F.substring_index(d, "/", 1)))
    model = F.when(imported, F.get(words, 1)).otherwise(after_slash)
    return make, model


def canonical_make(make: Column) -> Column:
    """GM and CHEV become CHEVROLET, VW becomes VOLKSWAGEN, anything containing M.BENZ MERCEDES-BENZ."""
    return (F.when(make.isin("GM", "CHEV"), F.lit("CHEVROLET"))
            .when(make == "VW", F.lit("VOLKSWAGEN"))
            .when(F.contains(make, F.lit("M.BENZ")), F.lit("MERCEDES-BENZ"))
            .otherwise(make))

"""First-come, first-served seat allocation: a fold in which each sale depends on all prior sales."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import running
from tallyline.operators.fold import KeyedFold
from tallyline.operators.hot_keys import HotKeys, find_hot_keys
from tallyline.plans.tickets.records import valid_sales
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sources.files import read_table
from tallyline.storage import materialise

DEFAULT_FIRST_WAVE_SIZE = 100_000

# A hot title's sales are processed in waves; each wave's last row number grows by this factor.
_WAVE_GROWTH_FACTOR = 16


@dataclass
class SeatAllocation:
    """Allocation state for one title: its granted seats and counts of granted and refused sales."""

    granted_events: int = 0
    refused_events: int = 0
    tickets_granted: int = 0
    seats_held: list[str | None] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.taken = set(self.seats_held)


def grant_if_free(
    office: SeatAllocation, seats: list[str | None], requests: int
) -> SeatAllocation:
    """Grant the first of ``requests`` identical sales if its seats are all distinct and free."""
    requested_seats = set(seats)
    is_granted = len(requested_seats) == len(seats) and office.taken.isdisjoint(
        requested_seats
    )
    if is_granted:
        office.granted_events += 1
        office.tickets_granted += len(seats)
        office.seats_held += seats
        office.taken |= requested_seats
    office.refused_events += requests - is_granted
    return office


def distinct_selections(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by title and seat selection, keeping the first and a ``requests`` count.

    Later sales of the same seats are refused whether or not the first is granted. They are only
    counted, in parallel, so the fold takes one step per distinct selection rather than per sale.
    """
    first_sale = F.min(F.struct(*POSITION_COLUMNS, "seats")).alias("first")
    return (
        sales.groupBy("movie_title", F.sort_array("seats"))
        .agg(first_sale, F.count("*").alias("requests"))
        .select("movie_title", "first.*", "requests")
    )


def build_allocation_fold() -> KeyedFold:
    """Build a fold that reduces valid sales to one :class:`SeatAllocation` per title."""
    return KeyedFold(
        key={"movie_title": F.col("movie_title")},
        inputs=[F.col("seats"), F.col("requests")],
        state_schema=(
            "granted_events bigint, refused_events bigint, tickets_granted bigint, "
            "seats_held array<string>"
        ),
        start=SeatAllocation,
        step=grant_if_free,
        condense=distinct_selections,
    )


def allocate_seats(
    sales: DataFrame, first_wave: int = DEFAULT_FIRST_WAVE_SIZE
) -> DataFrame:
    """Grant each title's sales in arrival order, refusing any that overlaps a granted one.

    Hot titles with more than ``first_wave`` sales are folded in waves, with the same result.
    """
    sales = sales.select("movie_title", *POSITION_COLUMNS, "seats")
    hot_keys = find_hot_keys(sales, "movie_title", min_rows=first_wave)
    if hot_keys is None:
        return build_allocation_fold().run(sales)
    non_hot_allocations = build_allocation_fold().run(sales.filter(~hot_keys.is_hot))
    return non_hot_allocations.unionByName(
        _allocate_in_waves(sales.filter(hot_keys.is_hot), hot_keys, first_wave)
    )


def _allocate_in_waves(
    sales: DataFrame, hot_keys: HotKeys, first_wave: int
) -> DataFrame:
    """Fold sales in exponentially growing waves, first collapsing conflicts with earlier waves.

    Grants are never revoked, so sales that request a granted seat can be refused in parallel. The
    remaining sequential work scales with a title's seat count and barely with its sales volume.
    """
    fold = build_allocation_fold()
    row_number = F.col("place")
    numbered_sales = running.with_running_measures(
        sales, ["movie_title"], {"place": running.count()}, hot_keys
    )
    numbered_sales = materialise(numbered_sales, "hot-sales")
    (max_row_number,) = numbered_sales.agg(F.max(row_number)).first()

    processed_rows = first_wave
    allocations = fold.run(numbered_sales.filter(row_number <= processed_rows))
    while processed_rows < max_row_number:
        allocations = materialise(allocations, "box-offices")
        wave_sales = numbered_sales.filter(
            row_number.between(processed_rows + 1, processed_rows * _WAVE_GROWTH_FACTOR)
        )
        allocations = fold.advance(
            fold.steps(_collapse_conflicting_sales(wave_sales, allocations)),
            allocations,
        )
        processed_rows *= _WAVE_GROWTH_FACTOR
    return allocations


def _collapse_conflicting_sales(sales: DataFrame, allocations: DataFrame) -> DataFrame:
    """Map all sales that request a granted seat to one sentinel selection that is always refused."""

    def explode_seats(
        df: DataFrame, seats_column: str, *extra_columns: str
    ) -> DataFrame:
        # A struct join key is null-safe: null labels compare equal inside it.
        join_key = F.struct("movie_title", "label").alias("seat")
        return df.withColumn("label", F.explode(seats_column)).select(
            join_key, *extra_columns
        )

    conflicts = (
        explode_seats(sales, "seats", *POSITION_COLUMNS)
        .join(explode_seats(allocations, "seats_held"), "seat", "left_semi")
        .select(*POSITION_COLUMNS, F.array_repeat(F.lit(""), 2).alias("one_seat_twice"))
        .distinct()
    )
    flagged_sales = sales.join(conflicts, list(POSITION_COLUMNS), "left")
    return flagged_sales.withColumn("seats", F.coalesce("one_seat_twice", "seats"))


def ticket_first_come_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's seat allocation under a first-come, first-served policy.

    One row per title. Each sale is granted or refused atomically, and a refused sale reserves no
    seats, so ``seats_held`` has no duplicate labels.
    """
    return allocate_seats(valid_sales(read_table(spark, data_dir, "ticket_events")))

"""Test ticket jobs that SQL cannot express against brute-force reference implementations."""

import random
import re
import unicodedata

from tallyline.plans.tickets import grants, history, titles
from tallyline.plans.tickets.records import valid_sales
from tallyline.schemas import SELL_EVENT_RECORD_SCHEMA
from tests import by_hand
from tests.support import assert_same_rows, frame, make_records


def events(spark, values):
    return frame(
        spark,
        make_records(*((None, value) for value in values)),
        SELL_EVENT_RECORD_SCHEMA,
    )


def reference_allocations(sales):
    for title, seat_lists in sales.items():
        allocated_seats, granted_count = [], 0
        for requested_seats in seat_lists:
            if len(set(allocated_seats + requested_seats)) == len(
                allocated_seats + requested_seats
            ):
                allocated_seats = allocated_seats + requested_seats
                granted_count = granted_count + 1
        yield (
            title,
            granted_count,
            len(seat_lists) - granted_count,
            len(allocated_seats),
            allocated_seats,
        )


def reference_clusters(sales):
    ticket_counts = {
        title: sum(map(len, seat_lists)) for title, seat_lists in sales.items()
    }
    lowercased = {title: unicodedata.normalize("NFC", title).lower() for title in sales}
    normalized = {
        title: re.sub(" +", " ", text).strip(" ") for title, text in lowercased.items()
    }

    def is_fuzzy_match(left, right):
        shorter, longer = sorted((normalized[left], normalized[right]), key=len)
        if shorter == longer or len(shorter) < 8:
            return shorter == longer
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    for cluster in by_hand.find_connected_components(sales, is_fuzzy_match):
        canonical_title = min(cluster, key=lambda title: (-ticket_counts[title], title))
        for title in cluster:
            yield (
                title,
                ticket_counts[title],
                canonical_title,
                len(cluster),
                sum(map(ticket_counts.get, cluster)),
            )


def test_first_come_allocation_matches_reference_on_sample(spark, sample_dir):
    expected = reference_allocations(by_hand.read_typed_sales(sample_dir))
    assert_same_rows(grants.ticket_first_come_fold(spark, sample_dir), expected)


def test_first_come_allocation_handles_duplicate_empty_and_null_labels(spark):
    rng = random.Random(4)
    labels = [None, "", *"ABCDEFG"]
    seat_lists = [rng.choices(labels, k=rng.randint(1, 3)) for _ in range(900)]
    values = [(f"T{rng.randrange(30)}", len(seats), seats) for seats in seat_lists]
    result = grants.allocate_seats(valid_sales(events(spark, values)))
    assert_same_rows(
        result, reference_allocations(by_hand.group_sales_by_title(values))
    )


def test_batched_allocation_matches_reference_for_skewed_titles(spark):
    rng = random.Random(9)
    labels = [None] * 20 + [""] * 20 + list(map(str, range(600)))
    seat_lists = [rng.choices(labels, k=rng.randint(1, 4)) for _ in range(3000)]
    names = rng.choices(["hot", "", "cold"], weights=[5, 4, 1], k=len(seat_lists))
    values = [(name, len(seats), seats) for name, seats in zip(names, seat_lists)]
    result = grants.allocate_seats(valid_sales(events(spark, values)), first_wave=10)
    assert_same_rows(
        result, reference_allocations(by_hand.group_sales_by_title(values))
    )
    assert any("box-offices" in path for path in result.inputFiles())


def test_title_clusters_match_reference_on_sample(spark, sample_dir):
    expected = reference_clusters(by_hand.read_typed_sales(sample_dir))
    assert_same_rows(titles.ticket_title_clusters(spark, sample_dir), expected)


def test_title_clustering_handles_many_near_duplicates_and_edge_cases(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("a:🌿", k=rng.randint(7, 9))) for _ in range(900)]
    names += [
        "",
        "  ",
        "Café",
        " CAFÉ",
        "cafe",
        "Tab\t",
        "Tab",
        "A  b",
        "a b",
        "x" * 700,
    ]
    names += ["x" * 699 + "y", "abcdefgh", "abcdefhg", "ΟΔΟΣ", "οδος"]
    values = [(name, 1, ["A"]) for name in names]
    result = titles.cluster_titles(valid_sales(events(spark, values)))
    assert_same_rows(result, reference_clusters(by_hand.group_sales_by_title(values)))


def test_sales_are_split_at_page_boundaries(spark, either_path):
    seat_lists = [["a", None], list("bcdefghij"), ["k"], list("lmn"), ["o"]]
    pages = history.seat_pages(
        events(spark, [("T", len(s), s) for s in seat_lists]), page_size=3
    )
    sold_seats = sum(seat_lists, [])
    assert_same_rows(
        pages, [("T", n + 1, sold_seats[3 * n : 3 * n + 3]) for n in range(6)]
    )

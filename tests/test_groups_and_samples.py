"""Tests for duplicate message clusters, patient alias groups and the stratified sample for manual review."""

from collections import Counter

from scanlane.queries.dataset import load
from scanlane.queries.patients import patient_alias_groups
from scanlane.queries.store import review_sample
from scanlane.queries.topic import duplicate_message_clusters
from scanlane.reports.store import draw_stratified_sample
from scanlane.schemas import RECORDS
from tests import brute_force
from tests.support import make_timestamp, create_df, read_rows, collect_sorted_rows


def test_message_clusters_match_brute_force_connected_components(spark, data_dir):
    edges = []
    for row in read_rows(data_dir, "messages"):
        message_id, record = row["message_id"], brute_force.parse_json_object(
            row["data"]
        )
        if record is None:
            continue
        edges.append((message_id, ("itself", message_id)))
        if event_id := brute_force.extract_sender_id(row["data"]):
            edges.append((message_id, event_id))
        string_values = [
            record.get(key)
            for key in ("patient_id", "modality", "study_date", "device_id")
        ]
        thickness = record.get("slice_thickness")
        if all(isinstance(value, str) for value in string_values) and type(
            thickness
        ) in (int, float):
            edges.append((message_id, (*string_values, repr(thickness + 0.0))))
    assert collect_sorted_rows(
        duplicate_message_clusters(spark, data_dir)
    ) == brute_force.groups(edges)


def test_alias_groups_match_brute_force_connected_components(spark, data_dir):
    records = read_rows(data_dir, "imaging_records")
    groups = brute_force.groups(
        (r["patient_id"], r["event_id"]) for r in records if r["patient_id"]
    )
    assert collect_sorted_rows(patient_alias_groups(spark, data_dir)) == [
        row for row in groups if row[2] > 1
    ]


def test_sample_has_up_to_five_unchanged_records_per_stratum(spark, data_dir):
    records = set(collect_sorted_rows(load(spark, data_dir, "imaging_records")))
    stratum_sizes = Counter((record[6], record[3]) for record in records)
    sample = collect_sorted_rows(review_sample(spark, data_dir))
    assert len({row[:7] for row in sample} & records) == len(sample)
    assert Counter((row[6], row[3], *row[7:]) for row in sample) == Counter(
        (*stratum, draw_index + 1, size, size / min(size, 5))
        for stratum, size in stratum_sizes.items()
        for draw_index in range(min(size, 5))
    )


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        (f"E{n}", make_timestamp(hours=n % 10), "P", "CT", "", n % 10, f"D{n // 10}")
        for n in range(4_000)
    ]
    records_df = create_df(spark, RECORDS, rows + rows[::10] * 5)
    sample = collect_sorted_rows(draw_stratified_sample(records_df, seed=1))
    assert all(
        160 < count < 240 for count in Counter(row[5] for row in sample).values()
    )
    assert (
        collect_sorted_rows(
            draw_stratified_sample(
                create_df(spark, RECORDS, rows[::-1]).repartition(5), seed=1
            )
        )
        == sample
    )
    assert collect_sorted_rows(draw_stratified_sample(records_df, seed=2)) != sample

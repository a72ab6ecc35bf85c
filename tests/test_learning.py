"""Evaluate the models on held-out data, independently of the training code."""

import itertools
import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from sitemerge.learning.appointments import (
    build_appointment_features,
    train_no_show_model,
)
from sitemerge.learning.classifier import with_probability
from sitemerge.learning.person_matching import train_person_matcher
from sitemerge.learning.person_pairs import generate_candidate_pairs, compare_pairs
from sitemerge.learning.person_profiles import build_person_profiles
from sitemerge.queries import models
from sitemerge.queries.expected import prepend_shared_ctes
from sitemerge.sources.extracts import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_row,
    write_extract,
)

CUTOFF = date(2024, 7, 1)

HELD_OUT_PERSONS_SQL = prepend_shared_ctes("""
    SELECT p.site, p.id, arg_min(upper(trim(identifier)), i.id) AS number
    FROM site_person p JOIN site_patient_identifier i ON i.site = p.site AND i.patient_id = p.id
    WHERE p.voided = 0 AND i.voided = 0 AND identifier_type = 1
      AND regexp_full_match(upper(trim(identifier)), 'NR[0-9]{10}')
    GROUP BY p.site, p.id
    HAVING number[-1] IN ('0', '1', '2')""")

LATER_APPOINTMENTS_SQL = prepend_shared_ctes(f"""
    SELECT site, patient_appointment_id, CASE status WHEN 'Missed' THEN 1 WHEN 'Completed' THEN 0 END AS missed
    FROM site_patient_appointment
    WHERE voided = 0 AND patient_id IS NOT NULL AND date_appointment_scheduled IS NOT NULL
      AND start_date_time >= '{CUTOFF}'""")


def test_matches_held_out_persons_with_high_precision_and_recall(
    spark, large_extract, tmp_path
):
    result = train_person_matcher(Extract(spark, large_extract).sites())
    matches = result.scored.collect()
    assert all(
        match.site_a < match.site_b and 0 <= match.score <= 1 for match in matches
    )
    assert len({match[:4] for match in matches}) == len(matches)

    identifiers = {
        (site, person_id): identifier
        for site, person_id, identifier in connect_duckdb(large_extract)
        .execute(HELD_OUT_PERSONS_SQL)
        .fetchall()
    }
    true_pairs = {
        (a, b)
        for a, b in itertools.combinations(sorted(identifiers), 2)
        if a[0] != b[0] and identifiers[a] == identifiers[b]
    }
    predicted_pairs = {
        (match[:2], match[2:4])
        for match in matches
        if match[:2] in identifiers and match[2:4] in identifiers
    }
    precision = len(predicted_pairs & true_pairs) / len(predicted_pairs)
    recall = len(predicted_pairs & true_pairs) / len(true_pairs)
    assert len(true_pairs) >= 50 and precision >= 0.9 and recall >= 0.7

    result.save(str(tmp_path / "out"))
    saved_metrics = json.loads((tmp_path / "out" / "metrics.json").read_text())
    assert saved_metrics == pytest.approx(
        {"true_pairs": len(true_pairs), "precision": precision, "recall": recall}
    )


def test_matches_persons_when_many_share_a_name(spark, tmp_path):
    # All persons are synthetic. Each is registered at both sites, and all share the same name.
    people = [(site, person_id) for site in "ab" for person_id in range(300)]
    folder = write_extract(
        tmp_path,
        person=[
            make_row(
                site, n, voided=0, birthdate=date(1950, 3, 4) + timedelta(days=67 * n)
            )
            for site, n in people
        ],
        person_name=[
            make_row(
                site,
                n,
                person_id=n,
                voided=0,
                given_name="Amara",
                family_name="Okoth",
                middle_name="Zuri" if site == "a" else None,
            )
            for site, n in people
        ],
        patient_identifier=[
            make_row(
                site,
                n,
                patient_id=n,
                voided=0,
                identifier_type=1,
                identifier=f"NR{n:010d}",
            )
            for site, n in people
        ],
    )
    assert_rows_equal(
        models.learn_person_matches(spark, folder).drop("score"),
        [("a", n, "b", n) for n in range(300)],
    )


@pytest.mark.parametrize("namesakes", [40, 41, 5000])
def test_birth_year_typo_yields_candidate_pair_regardless_of_name_frequency(
    spark, tmp_path, namesakes
):
    # All persons are synthetic. The first two records are the same individual.
    birthdates = [date(1971, 5, 17), date(1917, 5, 17)]
    birthdates += [
        date(1930, 1, 2) + timedelta(days=6 * n) for n in range(namesakes - 2)
    ]
    name = {"given_name": "Amara", "family_name": "Okoth"}
    folder = write_extract(
        tmp_path,
        person=[
            make_row("ab"[n % 2], n, voided=0, birthdate=birthdate)
            for n, birthdate in enumerate(birthdates)
        ],
        person_name=[
            make_row("ab"[n % 2], n, person_id=n, **name) for n in range(namesakes)
        ],
    )
    pairs = (
        generate_candidate_pairs(build_person_profiles(Extract(spark, folder).sites()))
        .selectExpr("one.id", "other.id")
        .collect()
    )
    assert (0, 1) in pairs and len(pairs) < 15 * namesakes


def test_matches_any_name_or_address_variant_regardless_of_length(spark, tmp_path):
    # The person is synthetic. Only the second of three names and addresses appears at the other site.
    long_name = "".join(chr(ord("a") + n * n % 23) for n in range(400))
    variants = [
        ("a", 1, "Jo", "1 Hill St"),
        ("a", 2, long_name, "2 Lake Rd"),
        ("a", 3, "Mo", "3 Dam Ave"),
    ]
    variants.append(("b", 1, long_name[:-30], "2 lake rd "))
    folder = write_extract(
        tmp_path,
        person=[make_row(site, 1, voided=0) for site in "ab"],
        person_name=[
            make_row(site, n, person_id=1, given_name=name, family_name=name[:5])
            for site, n, name, _ in variants
        ],
        person_address=[
            make_row(site, n, person_id=1, address1=street)
            for site, n, _, street in variants
        ],
    )
    profiles = build_person_profiles(Extract(spark, folder).sites())
    records = profiles.only(profiles.persons.selectExpr("*", "1 AS persons"))
    (pair_features,) = compare_pairs(
        generate_candidate_pairs(records), records
    ).collect()
    assert pair_features.further_name_part > 0.9 and pair_features.same_street == 1


@pytest.mark.parametrize("numbered", [False, True])
def test_placeholder_registrations_do_not_match_each_other(spark, tmp_path, numbered):
    # All persons and their identifiers are synthetic.
    people = [(site, person_id) for site in "ab" for person_id in range(500)]
    folder = write_extract(
        tmp_path,
        person=[
            make_row(site, n, voided=0, birthdate=date(1980, 2, 3))
            for site, n in people
        ],
        person_name=[
            make_row(
                site,
                n,
                person_id=n,
                given_name="Unknown" if n else "Amara",
                family_name="Unknown" if n else "Okoth",
            )
            for site, n in people
        ],
        patient_identifier=[
            make_row(
                site,
                n,
                patient_id=n,
                voided=0,
                identifier_type=1,
                identifier=f"NR{n:010d}" if numbered else None,
            )
            for site, n in people
        ],
    )
    assert_rows_equal(
        models.learn_person_matches(spark, folder).drop("score"), [("a", 0, "b", 0)]
    )


def test_no_show_model_meets_auc_threshold_and_scores_match_after_reload(
    spark, large_extract, tmp_path
):
    sites = Extract(spark, large_extract).sites()
    result = train_no_show_model(sites, CUTOFF)
    assert_matches_sql(
        result.scored.drop("risk"), LATER_APPOINTMENTS_SQL, large_extract
    )
    scored_rows = result.scored.collect()
    missed_risks, attended_risks = (
        [row.risk for row in scored_rows if row.missed == label] for label in (1, 0)
    )
    auc = sum((a > b) + (a == b) / 2 for a in missed_risks for b in attended_risks) / (
        len(missed_risks) * len(attended_risks)
    )
    assert auc >= 0.62
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    result.save(str(tmp_path / "out"))
    held_out_df = build_appointment_features(sites).filter(f"date(start) >= '{CUTOFF}'")
    rescored_df = with_probability(
        held_out_df, PipelineModel.load(str(tmp_path / "out" / "model")), "risk"
    )
    assert_rows_equal(rescored_df.select("site", "id", "missed", "risk"), scored_rows)


def test_appointment_outcome_does_not_leak_into_its_risk_score(spark, tmp_path):
    def make_appointment(appointment_id, start, scheduled_at, status):
        return make_row(
            "a",
            appointment_id,
            patient_id=1,
            voided=0,
            start_date_time=start,
            date_appointment_scheduled=scheduled_at,
            status=status,
        )

    def predict_risk(status):
        late_entry_time = datetime(2024, 12, 1)
        rows = [
            make_appointment(
                n, datetime(2024, n, 5), late_entry_time, ["Missed", "Completed"][n % 2]
            )
            for n in range(1, 7)
        ]
        rows.append(make_appointment(9, datetime(2024, 8, 1), late_entry_time, status))
        (scored_row,) = models.learn_missed_appointment_risk(
            spark, write_extract(tmp_path / status, patient_appointment=rows)
        ).collect()
        return scored_row.risk

    assert predict_risk("Missed") == pytest.approx(predict_risk("Completed"), abs=1e-9)


def test_both_models_handle_empty_training_data(spark, tmp_path):
    start = datetime(2024, 9, 1)
    first_appointment = make_row(
        "a",
        1,
        patient_id=1,
        voided=0,
        start_date_time=start,
        date_appointment_scheduled=start,
    )
    folder = write_extract(tmp_path, patient_appointment=[first_appointment])
    assert_rows_equal(models.learn_person_matches(spark, folder), [])
    assert_rows_equal(
        models.learn_missed_appointment_risk(spark, folder), [("a", 1, None, 0.5)]
    )

"""The four business questions, each from the sources and from the
warehouse, plus the report tables derived from the warehouse.

Code books (providers, specialties, diagnoses, procedures, the calendar and the
dimensions over them) have a fixed size and are broadcast after a row-count
check; encounters, junction rows and claims are never broadcast. Aggregations
run partial-then-final, so a hot provider, patient or diagnosis is reduced
map-side before any shuffle, and labels are attached after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import INPATIENT, UNKNOWN_KEY, is_payable, is_type, month_start
from carestar.operators.joins import broadcast_if_small
from carestar.operators.keyed import latest_per_key
from carestar.plans.facts import next_encounter, readmission_columns

TOP_K = 20
RATE_TYPE = "decimal(5,2)"


def ordered_report(df: DataFrame, *order) -> DataFrame:
    """Sort a report's rows for output.

    A report has one row per group of code-book labels and months, so its size
    is bounded by the code books and the calendar, never by the data volume.
    The aggregated rows are gathered into one partition and sorted there, which
    skips the sampling pass a range-partitioned global sort would run; the
    aggregation itself stays fully parallel.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def provider_specialty(providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """provider_id -> specialty_name for providers whose specialty resolves."""
    return broadcast_if_small(
        providers.select("provider_id", "specialty_id")
        .join(specialties.select("specialty_id", "specialty_name"), "specialty_id")
        .select("provider_id", "specialty_name"))


def monthly_encounters(encounters: DataFrame, providers: DataFrame,
                       specialties: DataFrame) -> DataFrame:
    """Encounters and distinct patients per admission month, provider
    specialty name and encounter type, from the sources."""
    return (encounters.join(provider_specialty(providers, specialties), "provider_id")
            .groupBy(month_start("encounter_date").alias("month"), "specialty_name",
                     "encounter_type")
            .agg(F.count(F.lit(1)).alias("total_encounters"),
                 F.count_distinct("patient_id").alias("unique_patients"))
            .transform(lambda d: ordered_report(d, "month", "specialty_name", "encounter_type")))


def monthly_encounters_approx(encounters: DataFrame, providers: DataFrame,
                              specialties: DataFrame, log2_registers: int = 14) -> DataFrame:
    """The monthly question with a sketch's estimate of distinct patients per group.

    The sketch counts small groups all but exactly and has a standard error of
    under 1% on large ones, so every group stays within 5% of the exact count,
    without a per-group distinct shuffle.
    """
    return (encounters.join(provider_specialty(providers, specialties), "provider_id")
            .groupBy(month_start("encounter_date").alias("month"), "specialty_name",
                     "encounter_type")
            .agg(F.count(F.lit(1)).alias("total_encounters"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", log2_registers)).cast("double")
                 .alias("unique_patients_approx"))
            .transform(lambda d: ordered_report(d, "month", "specialty_name", "encounter_type")))


PAIR_LABELS = ["icd10_code", "icd10_description", "cpt_code", "cpt_description"]


def rank_pairs(pairs: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Order pair counts by count, then codes and descriptions (NULLs last)."""
    ordered = pairs.orderBy(F.col("encounter_count").desc(),
                            F.col("icd10_code").asc_nulls_last(),
                            F.col("cpt_code").asc_nulls_last(),
                            F.col("icd10_description").asc_nulls_last(),
                            F.col("cpt_description").asc_nulls_last())
    return ordered if k is None else ordered.limit(k)


def _label_groups(book: DataFrame, ident: str, labels: list, name: str) -> tuple:
    """A code book as (id, group number) and (group number, labels).

    Codes with the same labels share a number. The ranking runs in one task over
    the different labels of the book, which doesn't grow with the encounters.
    """
    ranked = book.select(ident, *labels).distinct().withColumn(
        name, F.dense_rank().over(Window.orderBy(*labels)))
    return (broadcast_if_small(ranked.where(F.col(ident).isNotNull()).select(ident, name).distinct()),
            broadcast_if_small(ranked.select(name, *labels).distinct()))


def dx_px_pair_counts(encounter_diagnoses: DataFrame, diagnoses: DataFrame,
                      encounter_procedures: DataFrame, procedures: DataFrame) -> DataFrame:
    """Distinct encounters per diagnosis and procedure label group, from the
    junction tables. Only ids and group numbers are shuffled: each side once, by
    encounter, which serves its distinct step and the join. Labels come last."""
    dx, dx_labels = _label_groups(diagnoses, "diagnosis_id", PAIR_LABELS[:2], "dx")
    px, px_labels = _label_groups(procedures, "procedure_id", PAIR_LABELS[2:], "px")

    def groups(rows, book, ident, name):
        return (rows.where(F.col("encounter_id").isNotNull()).join(book, ident)
                .select("encounter_id", name).repartition("encounter_id").distinct())
    return (groups(encounter_diagnoses, dx, "diagnosis_id", "dx")
            .join(groups(encounter_procedures, px, "procedure_id", "px"), "encounter_id")
            .groupBy("dx", "px").agg(F.count(F.lit(1)).alias("encounter_count"))
            .join(dx_labels, "dx").join(px_labels, "px")
            .select(*PAIR_LABELS, "encounter_count"))


def top_dx_px_pairs(encounter_diagnoses, diagnoses, encounter_procedures, procedures,
                    k: int | None = TOP_K) -> DataFrame:
    """The k diagnosis and procedure pairs on the most distinct encounters;
    k=None returns every pair."""
    return rank_pairs(dx_px_pair_counts(encounter_diagnoses, diagnoses,
                                        encounter_procedures, procedures), k)


def rate_columns(stays="index_stays", readmits="readmissions") -> list:
    """readmission_rate_pct = 100 * readmissions / index_stays, half up, 2 places."""
    pct = F.round(F.col(readmits).cast("decimal(20,0)") * F.lit(100)
                  / F.col(stays).cast("decimal(20,0)"), 2)
    return [F.col("specialty_name"), F.col(stays).cast("bigint").alias("index_stays"),
            F.col(readmits).cast("bigint").alias("readmissions"),
            pct.cast(RATE_TYPE).alias("readmission_rate_pct")]


def readmission_rate(encounters: DataFrame, providers: DataFrame, specialties: DataFrame,
                     days: int = 30) -> DataFrame:
    """Share of discharged inpatient stays followed within ``days`` by any
    other encounter of the same patient, per specialty of the index stay.

    The return lookup is the forward as-of search over all encounters, so it is
    an equi-partitioned sort rather than a range join per patient.
    """
    stays = (encounters.where(is_type("encounter_type", INPATIENT)
                              & F.col("discharge_date").isNotNull())
             .join(provider_specialty(providers, specialties), "provider_id"))
    flagged = (stays.join(next_encounter(encounters, probes=stays), "encounter_id", "left")
               .select("specialty_name", readmission_columns(days)[0]))
    return (flagged.groupBy("specialty_name")
            .agg(F.count(F.lit(1)).alias("index_stays"),
                 F.count_if("is_readmit_30d").alias("readmissions"))
            .select(*rate_columns())
            .transform(lambda d: ordered_report(d, F.col("readmission_rate_pct").desc(),
                                                "specialty_name")))


def revenue_by_specialty(billing: DataFrame, encounters: DataFrame, providers: DataFrame,
                         specialties: DataFrame) -> DataFrame:
    """Allowed amount and number of payable claims per encounter month and
    provider specialty, from the sources."""
    enc = (encounters.select("encounter_id", "provider_id", "encounter_date")
           .join(provider_specialty(providers, specialties), "provider_id"))
    return (billing.where(is_payable("claim_status"))
            .select("encounter_id", "allowed_amount")
            .join(enc, "encounter_id")
            .groupBy(month_start("encounter_date").alias("month"), "specialty_name")
            .agg(F.sum("allowed_amount").cast("decimal(38,2)").alias("total_allowed"),
                 F.count(F.lit(1)).alias("claim_count"))
            .transform(lambda d: ordered_report(d, F.col("total_allowed").desc_nulls_first(),
                                                "month", "specialty_name")))


def revenue_restatement(encounters: DataFrame, billing: DataFrame,
                        claim_updates: DataFrame) -> DataFrame:
    """Allowed revenue per encounter month as it was known at the end of each month.

    as_of runs over the months in which claim updates were received. change is
    the difference from the month before, or from billing alone for the first.

    A claim version is valid until the claim's next one, so it adds its amount in
    the month it comes in and takes away what it replaces. These signed changes are
    summed per as_of and encounter month, and a running sum over months gives
    the totals: claims are never repeated for the months they stay unchanged.
    """
    def counted(claims: DataFrame) -> DataFrame:
        pays = is_payable("claim_status")
        return claims.withColumns({"amount": F.when(pays, F.coalesce("allowed_amount", F.lit(0))).otherwise(0),
                                   "n": pays.cast("int")})
    # Of the versions of one month only the last one counts at its end.
    known, versions = counted(billing), counted(latest_per_key(
        claim_updates.withColumn("as_of", month_start("received_at")), ["billing_id", "as_of"], "received_at"))
    replaced = known.join(versions.groupBy("billing_id").agg(F.min("as_of").alias("as_of")), "billing_id")
    before = F.lag(F.struct("encounter_id", "amount", "n")).over(
        Window.partitionBy("billing_id").orderBy("as_of"))
    outdated = versions.select("as_of", before.alias("was")).where("was IS NOT NULL").select("as_of", "was.*")
    columns = ["as_of", "encounter_id", "amount", "n"]
    less = lambda rows: rows.select(*columns[:2], (-F.col("amount")).alias("amount"), (-F.col("n")).alias("n"))
    changes = (known.withColumn("as_of", F.lit(None).cast("date")).select(*columns)
               .unionByName(versions.select(*columns)).unionByName(less(replaced)).unionByName(less(outdated)))
    months = encounters.where(F.col("encounter_date").isNotNull()).select(
        "encounter_id", month_start("encounter_date").alias("month"))
    net = (changes.groupBy("encounter_id", "as_of").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
           .join(months, "encounter_id").groupBy("month", "as_of")
           .agg(F.sum("amount").alias("amount"), F.sum("n").alias("n")))
    start, end = versions.agg(F.min("as_of"), F.max("as_of")).first()
    # One row per encounter month and as_of, led by one with a NULL as_of for billing alone.
    every = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = months.select("month").distinct().select(
        "month", F.explode(F.concat(F.array(F.lit(None).cast("date")), every)).alias("as_of"))
    so_far = Window.partitionBy("month").orderBy(F.col("as_of").asc_nulls_first())
    there = F.col("as_of").eqNullSafe(F.col("at")) & (F.col("month") == F.col("of"))
    return (grid.join(broadcast_if_small(net.withColumnsRenamed({"month": "of", "as_of": "at"})), there, "left")
            .select("as_of", "month", F.coalesce("amount", F.lit(0)).alias("change"),
                    F.coalesce("n", F.lit(0)).alias("n"))
            .select("as_of", "month", F.sum("change").over(so_far).cast("decimal(38,2)").alias("total_allowed"),
                    F.sum("n").over(so_far).cast("bigint").alias("claim_count"),
                    F.col("change").cast("decimal(38,2)").alias("change"))
            .where("as_of IS NOT NULL").orderBy("as_of", "month"))


# ---------------------------------------------------------------------------
# Warehouse forms
# ---------------------------------------------------------------------------

def _calendar_months(dim_date: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_date.select(F.col("date_key").alias("admit_date_key"),
                                              "year", "month"))


def _specialty_labels(dim_specialty: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_specialty.select("specialty_key", "specialty_name"))


def star_monthly_encounters(wh: dict) -> DataFrame:
    """Fact rows per admission month, specialty key and type key, grouped
    to patient level first, then rolled up, labelled last."""
    fact = wh["fact_encounters"]
    per_patient = (fact.join(_calendar_months(wh["dim_date"]), "admit_date_key")
                   .groupBy("year", "month", "specialty_key", "encounter_type_key", "patient_key")
                   .agg(F.sum("encounter_count").alias("n")))
    rolled = (per_patient.groupBy("year", "month", "specialty_key", "encounter_type_key")
              .agg(F.sum("n").cast("bigint").alias("total_encounters"),
                   F.count(F.lit(1)).alias("unique_patients")))
    types = broadcast_if_small(wh["dim_encounter_type"].select(
        "encounter_type_key", F.col("type_name").alias("encounter_type")))
    return (rolled.join(_specialty_labels(wh["dim_specialty"]), "specialty_key")
            .join(types, "encounter_type_key")
            .select(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
                    .alias("month"), "specialty_name", "encounter_type", "total_encounters",
                    "unique_patients")
            .transform(lambda d: ordered_report(d, "month", "specialty_name", "encounter_type")))


def star_pair_counts(wh: dict) -> DataFrame:
    """Pair counts from the bridges: procedures deduplicated per encounter, rows
    counted per (diagnosis, procedure) key pair, then summed per label group."""
    dxb = wh["bridge_encounter_diagnoses"].select("encounter_sk", "diagnosis_key")
    pxb = (wh["bridge_encounter_procedures"].select("encounter_sk", "procedure_key")
           .repartition("encounter_sk").distinct())
    return label_pairs(dxb.join(pxb, "encounter_sk")
                       .groupBy("diagnosis_key", "procedure_key")
                       .agg(F.count(F.lit(1)).alias("n")), wh)


def label_pairs(by_keys: DataFrame, wh: dict) -> DataFrame:
    """Counts n per (diagnosis_key, procedure_key), summed per group of labels."""
    dx = broadcast_if_small(wh["dim_diagnosis"].select("diagnosis_key", "icd10_code",
                                                       "icd10_description"))
    px = broadcast_if_small(wh["dim_procedure"].select("procedure_key", "cpt_code",
                                                       "cpt_description"))
    return (by_keys.join(dx, "diagnosis_key").join(px, "procedure_key")
            .groupBy(*PAIR_LABELS)
            .agg(F.sum("n").cast("bigint").alias("encounter_count")))


def star_top_dx_px_pairs(wh: dict, k: int | None = TOP_K) -> DataFrame:
    """The top k pairs from the bridges, ranked as the source form."""
    return rank_pairs(star_pair_counts(wh), k)


def star_readmission_rate(wh: dict) -> DataFrame:
    """The stored flag over inpatient fact rows with a known discharge."""
    fact = wh["fact_encounters"]
    per_key = (fact.where(F.col("is_inpatient") & (F.col("discharge_date_key") != UNKNOWN_KEY))
               .groupBy("specialty_key")
               .agg(F.count(F.lit(1)).alias("stays"),
                    F.count_if("is_readmit_30d").alias("readmits")))
    return (per_key.join(_specialty_labels(wh["dim_specialty"]), "specialty_key")
            .groupBy("specialty_name")
            .agg(F.sum("stays").alias("index_stays"), F.sum("readmits").alias("readmissions"))
            .select(*rate_columns())
            .transform(lambda d: ordered_report(d, F.col("readmission_rate_pct").desc(),
                                                "specialty_name")))


def star_revenue_by_specialty(wh: dict) -> DataFrame:
    """Stored money measures of fact rows with a payable claim, per
    admission month and specialty key, labelled after aggregation."""
    fact = wh["fact_encounters"]
    rolled = (fact.where(F.col("claim_count") > 0)
              .join(_calendar_months(wh["dim_date"]), "admit_date_key")
              .groupBy("year", "month", "specialty_key")
              .agg(F.sum("total_allowed_amount").cast("decimal(38,2)").alias("total_allowed"),
                   F.sum("claim_count").cast("bigint").alias("claim_count")))
    return (rolled.join(_specialty_labels(wh["dim_specialty"]), "specialty_key")
            .select(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
                    .alias("month"), "specialty_name", "total_allowed", "claim_count")
            .transform(lambda d: ordered_report(d, F.col("total_allowed").desc_nulls_first(),
                                                "month", "specialty_name")))


def weighted_bridge_revenue(wh: dict) -> DataFrame:
    """Each encounter's allowed revenue split over its diagnosis-bridge rows with
    weight 1 / (bridge rows of the encounter), summed per diagnosis.

    The per-encounter row count is an aggregate joined back on encounter_sk
    (bounded by the diagnoses of one encounter), not a window over a hot key.
    """
    b = wh["bridge_encounter_diagnoses"].select("encounter_sk", "diagnosis_key")
    n = b.groupBy("encounter_sk").agg(F.count(F.lit(1)).alias("n"))
    fact = wh["fact_encounters"].select("encounter_sk", "total_allowed_amount")
    shares = (b.join(n, "encounter_sk").join(fact, "encounter_sk")
              .select("diagnosis_key", "encounter_sk",
                      (F.col("total_allowed_amount").cast("double") / F.col("n")).alias("share")))
    per_dx = (shares.groupBy("diagnosis_key")
              .agg(F.count(F.lit(1)).alias("encounters"),
                   F.sum("share").alias("allocated_allowed")))
    dx = broadcast_if_small(wh["dim_diagnosis"].select("diagnosis_key", "diagnosis_id",
                                                       "icd10_code"))
    return (per_dx.join(dx, "diagnosis_key")
            .select("diagnosis_id", "icd10_code", F.col("encounters").cast("bigint"),
                    F.col("allocated_allowed").cast("double")))


def diagnosis_revenue_shares(wh: dict) -> DataFrame:
    """Each diagnosis-bridge row's part of its encounter's allowed revenue, in whole cents.

    Every row gets an equal part cut to whole cents; the cents left over go one
    each to the first rows by sequence (NULL last) and diagnosis_id, so the
    shares of an encounter add up to its total. The window spans the diagnoses of one encounter.
    """
    dx = broadcast_if_small(wh["dim_diagnosis"].select("diagnosis_key", "diagnosis_id"))
    rows = (wh["bridge_encounter_diagnoses"].select("encounter_sk", "diagnosis_key", "diagnosis_sequence")
            .join(dx, "diagnosis_key")
            .join(wh["fact_encounters"].select("encounter_sk", "encounter_id", "total_allowed_amount"),
                  "encounter_sk"))
    own = Window.partitionBy("encounter_sk")
    cents = (F.col("total_allowed_amount") * 100).cast("bigint")
    ranked = rows.select(
        "encounter_id", "diagnosis_id", cents.alias("cents"), F.count(F.lit(1)).over(own).alias("n"),
        F.row_number().over(own.orderBy(F.col("diagnosis_sequence").asc_nulls_last(), "diagnosis_id")).alias("nth"))
    part, left = F.expr("cents div n"), F.expr("cents % n")
    share = part + F.when(F.col("nth") <= F.abs(left), F.signum(left).cast("bigint")).otherwise(0)
    return ranked.select(
        "encounter_id", "diagnosis_id",
        F.round(F.lit(1).cast("decimal(20,10)") / F.col("n"), 5).cast("decimal(6,5)").alias("allocation_factor"),
        (share.cast("decimal(20,0)") / 100).cast("decimal(14,2)").alias("allowed_share"))


PERIODS = ("month", "quarter", "year")
LOG2_REGISTERS = 14


def patient_sketches(encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """One summary per admission month and specialty: encounters, and a sketch of their patients."""
    return (encounters.join(provider_specialty(providers, specialties), "provider_id")
            .groupBy(month_start("encounter_date").alias("month"), "specialty_name")
            .agg(F.count(F.lit(1)).alias("total_encounters"),
                 F.hll_sketch_agg("patient_id", LOG2_REGISTERS).alias("patients")))


def patient_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Encounters and estimated distinct patients per month, quarter and year, for each
    specialty and (specialty_name NULL) for all together, from stored monthly summaries.

    Sketches merge without counting a patient twice. Their standard error is under 1%.
    """
    period = F.explode(F.array(*[F.struct(
        F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start"), own.alias("specialty_name"),
        F.lit(whole).alias("whole")) for p in PERIODS
        for own, whole in ((F.col("specialty_name"), False), (F.lit(None).cast("string"), True))]))
    return (sketches.select(period.alias("p"), "total_encounters", "patients").groupBy("p")
            .agg(F.sum("total_encounters").alias("total_encounters"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).cast("double")
                 .alias("unique_patients_approx"))
            .select("p.period_type", "p.period_start", "p.specialty_name", "total_encounters",
                    "unique_patients_approx"))


def department_census(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Inpatients per day and department, beside its number of beds.

    A stay counts from its admission day up to the day before its discharge, an
    open one up to the last day. Days run from the first to the last admission;
    stays in no known department count under -1. Admissions and discharges are
    added up per day first, so the running sum has one row per department and day.
    """
    known = (departments.where(F.col("department_id").isNotNull()).groupBy("department_id")
             .agg(F.max("capacity").alias("capacity")))
    stays = (encounters.where(is_type("encounter_type", INPATIENT) & F.col("encounter_date").isNotNull())
             .select("department_id", F.to_date("encounter_date").alias("start"),
                     F.to_date("discharge_date").alias("end")))
    first, last = stays.agg(F.min("start"), F.max("start")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    wards = known.unionByName(encounters.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, None)], known.schema))
    changes = (stays.where("end IS NULL OR end > start")
               .join(broadcast_if_small(known.select("department_id", F.lit(True).alias("known"))),
                     "department_id", "left")
               .select(F.when(F.col("known"), F.col("department_id")).otherwise(UNKNOWN_KEY)
                       .alias("department_id"),
                       F.explode(F.array(F.struct(F.col("start").alias("census_date"), F.lit(1).alias("n")),
                                         F.struct(F.col("end").alias("census_date"), F.lit(-1).alias("n"))))
                       .alias("change"))
               .select("department_id", "change.*")
               .groupBy("department_id", "census_date").agg(F.sum("n").alias("net")))
    so_far = Window.partitionBy("department_id").orderBy("census_date")
    return (wards.withColumn("census_date", F.explode(days))
            .join(changes, ["department_id", "census_date"], "left")
            .select("census_date", "department_id",
                    F.sum(F.coalesce("net", F.lit(0))).over(so_far).alias("inpatients"), "capacity"))

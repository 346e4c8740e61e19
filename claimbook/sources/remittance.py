"""Parse X12 835 remittance files, in which payers report the payments and adjustments for each claim.

A file is a sequence of segments, with delimiters defined by its ISA header. ST starts a transaction, which is one
deposit: BPR gives its amount and date, and TRN its trace number and payer. Each CLP starts a claim, whose CAS
segments list adjustments to the claim itself or to the service line of the preceding SVC. PLB holds
provider-level adjustments to the deposit, and SE ends the transaction.

Malformed data is never repaired. It is rejected at the smallest scope that leaves the rest valid: a file without
a header, a transaction without an SE, a claim with a missing id or an invalid amount, or a single adjustment.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbook.concurrency import run_concurrently
from claimbook.functions.claims import DENIED, PAID
from claimbook.functions.dates import iso_date
from claimbook.operators.joins import lookup_join
from claimbook.scratch import stage_as_parquet
from claimbook.sources.extracts import MONEY
from claimbook.sources.schema import Schema

PAYMENTS_TABLE = "bronze_remit_payments"
ADJUSTMENTS_TABLE = "bronze_remit_adjustments"
DEPOSITS_TABLE = "bronze_remit_deposits"
QUARANTINE_TABLE = "quarantine_remittances"

REVERSED = "REVERSED"

# A task needs a few hundred megabytes of memory to sort the segments of this much text.
TEXT_BYTES_PER_TASK = 8 << 20

# CLP02 claim status codes: processed (as primary, secondary or tertiary), denied, and reversal of a prior payment.
STATUS_CODES = {
    PAID: ("1", "2", "3", "19", "20", "21"),
    DENIED: ("4",),
    REVERSED: ("22",),
}

# 1-based positions of the element, component and segment delimiters in the ISA header.
_ELEMENT_AT = 4
_COMPONENT_AT = 105
_SEGMENT_AT = 106
_AMOUNT_PATTERN = r"\A-?(?:\d{1,16}(?:\.\d{1,2})?|\.\d{1,2})\z"
# A CAS or PLB segment holds up to six adjustments.
_CAS_SLOTS = range(1, 7)

_DEPOSIT_KEY = ["file_id", "transaction_no"]
_CLAIM_KEY = ["file_id", "claim_no"]
_DEPOSIT_DETAIL_COLUMNS = ["payer_id", "payer_name", "trace_number", "payment_date"]


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` into the `remittance_files` extract's schema. `file_id` is a hash of the path."""
    text_df = spark.read.options(recursiveFileLookup=True).text(folder, wholetext=True)
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_segments(files: DataFrame) -> DataFrame:
    """Return one row per segment with its `elements`, transaction, claim and any rejection reason (`fault`).

    `transaction_no` and `claim_no` are running counts of a file's ST and CLP segments, including rejected ones.
    Whole files are repartitioned once based on their total size, so the segments need no further shuffle.
    """
    tag = F.col("tag")
    file_window = Window.partitionBy("file_id").orderBy("segment_no")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    following_window = file_window.orderBy(F.desc("segment_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_boundary = F.last(F.when(tag.isin("ST", "SE"), tag), ignorenulls=True)
    loop = F.struct(
        "tag", _element(1).alias("claim_id"), _claim_rejection_reason().alias("fault")
    )
    annotated_df = _split_segments(_repartition_files(files)).withColumns(
        {
            "transaction_no": F.count_if(tag == "ST").over(running_window).cast("int"),
            "claim_no": F.count_if(tag == "CLP").over(running_window).cast("int"),
            "loop": F.last(
                F.when(tag.isin("ST", "LX", "CLP", "PLB", "SE"), loop), ignorenulls=True
            ).over(running_window),
            "is_opened": (tag == "ST")
            | nearest_boundary.over(preceding_window).eqNullSafe("ST"),
            "is_closed": (tag == "SE")
            | nearest_boundary.over(following_window).eqNullSafe("SE"),
        }
    )
    error_reason = (
        F.when(~F.col("has_header"), "not_a_remittance_file")
        .when(~tag.rlike(r"\A[A-Z][A-Z0-9]{1,2}\z"), "not_a_segment")
        .when(
            ~F.col("is_opened"),
            F.when(tag.isin("BPR", "CLP", "CAS", "PLB"), "outside_transaction"),
        )
        .when(~F.col("is_closed"), "unfinished_transaction")
        .when(F.col("loop.tag") == "CLP", F.col("loop.fault"))
        .when(tag.isin("CAS", "SVC"), "outside_claim")
    )
    validated_df = annotated_df.select(
        "*",
        "loop.claim_id",
        (F.col("has_header") & F.col("is_opened") & F.col("is_closed")).alias(
            "in_transaction"
        ),
        error_reason.alias("fault"),
    )
    return stage_as_parquet(
        validated_df.drop("loop", "is_opened", "is_closed", "has_header")
    )


def parse_deposits(segments: DataFrame) -> DataFrame:
    """Return one row per complete transaction. `imbalance` is the amount unexplained by claims and PLB adjustments."""
    tag = F.col("tag")
    is_valid_claim = _is_valid_segment("CLP")

    def first_where(condition: Column, value: Column) -> Column:
        return F.min(F.when(condition, F.struct("segment_no", value.alias("value"))))[
            "value"
        ]

    payment_date_text = F.regexp_replace(
        F.regexp_extract(_element(16), r"\A\d{8}\z", 0), r"(....)(..)(..)", "$1-$2-$3"
    )
    plb_amount = sum(F.zeroifnull(_parse_amount(2 + 2 * slot)) for slot in _CAS_SLOTS)
    expected_count = first_where(
        tag == "SE", F.regexp_extract(_element(1), r"\A\d+\z", 0).try_cast("long")
    )
    actual_count = (
        first_where(tag == "SE", F.col("segment_no")) - F.min("segment_no") + 1
    )
    # The aggregation is sort-based, so filter to the segments it needs first.
    deposit_segments = segments.where(
        F.col("in_transaction") & tag.isin("ST", "BPR", "TRN", "N1", "CLP", "PLB", "SE")
    )
    transactions = deposit_segments.groupBy(*_DEPOSIT_KEY, "landed_at")
    totals = transactions.agg(
        first_where(tag == "TRN", _element(3)).alias("payer_id"),
        first_where((tag == "N1") & (_element(1) == "PR"), _element(2)).alias(
            "payer_name"
        ),
        first_where(tag == "TRN", _element(2)).alias("trace_number"),
        first_where(tag == "BPR", iso_date(payment_date_text)).alias("payment_date"),
        first_where(tag == "BPR", _element(4)).alias("payment_method"),
        first_where(tag == "BPR", _parse_amount(2)).alias("deposit_amount"),
        F.count_if(is_valid_claim).alias("loaded_claims"),
        F.count_if((tag == "CLP") & ~is_valid_claim).alias("rejected_claims"),
        F.sum(F.when(is_valid_claim, _parse_amount(4)).otherwise(0))
        .cast(MONEY)
        .alias("claims_paid"),
        F.sum(F.when(tag == "PLB", plb_amount).otherwise(0))
        .cast(MONEY)
        .alias("provider_adjustments"),
        expected_count.eqNullSafe(actual_count).alias("segment_count_ok"),
    )
    imbalance = (
        F.col("deposit_amount") + F.col("provider_adjustments") - F.col("claims_paid")
    )
    return totals.select(
        *totals.columns[:-1],
        imbalance.cast(MONEY).alias("imbalance"),
        "segment_count_ok",
    )


def with_resent_flag(deposits_df: DataFrame) -> DataFrame:
    """Add `is_resent`, which is true if a deposit with the same payer and trace number landed earlier."""
    dedup_key = ["payer_id", "trace_number"]
    arrival_order = F.struct("landed_at", *_DEPOSIT_KEY)
    earliest_df = deposits_df.groupBy(dedup_key).agg(
        F.min(arrival_order).alias("original")
    )
    is_resent = F.coalesce(F.col("original") < arrival_order, F.lit(False))
    return lookup_join(deposits_df, earliest_df, dedup_key).select(
        *deposits_df.columns, is_resent.alias("is_resent")
    )


def parse_adjustments(segments: DataFrame) -> DataFrame:
    """Return one row per valid adjustment of a valid claim, with its service line and reason code (e.g. `CO-197`)."""
    is_svc = F.col("tag") == "SVC"
    claim_window = Window.partitionBy(_CLAIM_KEY).orderBy("segment_no")
    procedure = F.nullif(
        F.split_part(_element(1), F.col("component_separator"), F.lit(2)), F.lit("")
    )
    annotated_df = segments.where(
        _is_valid_segment("CAS") | _is_valid_segment("SVC")
    ).withColumns(
        {
            "cas_no": F.count_if(~is_svc).over(claim_window).cast("int"),
            "service_line": F.count_if(is_svc).over(claim_window).cast("int"),
            "line": F.last(
                F.when(is_svc, F.struct(procedure.alias("procedure_code"))),
                ignorenulls=True,
            ).over(claim_window),
        }
    )
    adjustments_df = (
        annotated_df.where(~is_svc)
        .select("*", F.inline(_cas_slots()))
        .dropna(subset=["carc_code", "adjustment_amount"])
    )
    return adjustments_df.select(
        *_CLAIM_KEY,
        "cas_no",
        "slot",
        "claim_id",
        "service_line",
        "line.procedure_code",
        "carc_code",
        "adjustment_amount",
    )


def payments(segments: DataFrame, deposits_df: DataFrame) -> DataFrame:
    """Return one row per valid claim payment in the given deposits, with the deposit's payer, trace number and date."""
    status = F.coalesce(
        *[
            F.when(_element(2).isin(*codes), name)
            for name, codes in STATUS_CODES.items()
        ]
    )
    claims = segments.where(_is_valid_segment("CLP")).select(
        *_DEPOSIT_KEY,
        "claim_no",
        "claim_id",
        _element(7).alias("payer_claim_id"),
        _element(2).alias("status_code"),
        F.coalesce(status, F.lit("OTHER")).alias("claim_status"),
        _parse_amount(3).alias("billed_amount"),
        _parse_amount(4).alias("paid_amount"),
        _parse_amount(5).alias("member_liability"),
    )
    return lookup_join(
        claims,
        deposits_df.select(*_DEPOSIT_KEY, *_DEPOSIT_DETAIL_COLUMNS),
        _DEPOSIT_KEY,
        "inner",
    )


def get_deduplicated_payments(files: DataFrame) -> DataFrame:
    """Return the claim payments in the files, excluding those from resent deposits."""
    segments = read_segments(files)
    return payments(
        segments,
        with_resent_flag(stage_as_parquet(parse_deposits(segments))).where(
            "NOT is_resent"
        ),
    )


def reconcile_adjustments(
    payments_df: DataFrame, adjustments_df: DataFrame
) -> DataFrame:
    """Add each payment's total `adjusted_amount` and `is_balanced`, true if that total equals billed minus paid.

    For denied claims, `denial_code` is the reason code of the largest adjustment.
    """
    totals = adjustments_df.groupBy(_CLAIM_KEY).agg(
        F.sum("adjustment_amount").alias("adjusted"),
        F.max(F.struct("adjustment_amount", "carc_code")).alias("largest"),
    )
    adjusted_amount = F.zeroifnull("adjusted")
    return payments_df.join(totals, _CLAIM_KEY, "left").select(
        *payments_df.columns,
        adjusted_amount.cast(MONEY).alias("adjusted_amount"),
        (F.col("billed_amount") - F.col("paid_amount") == adjusted_amount).alias(
            "is_balanced"
        ),
        F.when(F.col("claim_status") == DENIED, F.col("largest.carc_code")).alias(
            "denial_code"
        ),
    )


def with_denial_category(
    rows: DataFrame, denial_codes: DataFrame, code_column: str = "denial_code"
) -> DataFrame:
    """Look up `denial_category` by reason code: null if unmatched, or the first alphabetically if several match."""
    categories = denial_codes.groupBy(F.col("carc_code").alias(code_column)).agg(
        F.min("denial_category").alias("denial_category")
    )
    return lookup_join(rows, categories, [code_column])


def get_rejected_segments(segments: DataFrame) -> DataFrame:
    """Return segments that were rejected or contain an invalid adjustment, with their raw text and rejection reason."""
    has_invalid_slot = F.exists(
        _cas_slots(),
        lambda slot: slot.is_filled
        & (slot.carc_code.isNull() | slot.adjustment_amount.isNull()),
    )
    reason = F.coalesce(
        "fault",
        F.when((F.col("tag") == "CAS") & has_invalid_slot, "invalid_adjustment"),
    )
    raw_text = F.call_function("array_join", "elements", "element_separator")
    annotated_df = segments.select(
        "file_id", "segment_no", reason.alias("reason"), raw_text.alias("raw_text")
    )
    return annotated_df.where(F.isnotnull("reason"))


def load_remittances(schema: Schema, files: DataFrame) -> None:
    """Overwrite the deposit, payment and adjustment tables from the files, and quarantine rejected segments."""
    segments = read_segments(files)
    tables = {
        DEPOSITS_TABLE: with_resent_flag(stage_as_parquet(parse_deposits(segments))),
        ADJUSTMENTS_TABLE: parse_adjustments(segments),
        QUARANTINE_TABLE: get_rejected_segments(segments),
    }
    run_concurrently(
        schema.spark,
        [partial(schema.table(name).replace, df) for name, df in tables.items()],
    )
    schema.table(PAYMENTS_TABLE).replace(
        reconcile_adjustments(
            payments(segments, schema.read(DEPOSITS_TABLE)),
            schema.read(ADJUSTMENTS_TABLE),
        )
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by `file_id`, scaling the partition count with the total text size to limit task size.

    Adaptive query execution would size partitions by compressed bytes and never exceed the shuffle partition count.
    """
    text_bytes = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        text_bytes // TEXT_BYTES_PER_TASK + 1,
    )
    return files.repartition(num_partitions, "file_id")


def _split_segments(files: DataFrame) -> DataFrame:
    """Return one row per non-empty segment, with line breaks removed. Files without an ISA header are not split."""
    content = F.col("content")
    has_header = F.coalesce(
        content.startswith("ISA") & (F.length(content) >= _SEGMENT_AT), F.lit(False)
    )
    raw_segments = F.split(content, _escape_regex(content.substr(_SEGMENT_AT, 1)))
    segment_texts = F.array_remove(
        F.transform(raw_segments, lambda text: F.regexp_replace(text, r"[\r\n]", "")),
        "",
    )
    split_df = files.select(
        "file_id",
        "landed_at",
        has_header.alias("has_header"),
        F.when(has_header, content.substr(_ELEMENT_AT, 1))
        .otherwise("*")
        .alias("element_separator"),
        content.substr(_COMPONENT_AT, 1).alias("component_separator"),
        F.when(has_header, segment_texts).otherwise(F.array(content)).alias("texts"),
    )
    segments = split_df.select("*", F.posexplode_outer("texts").alias("index", "text"))
    elements = F.split("text", _escape_regex(F.col("element_separator")))
    segments = segments.withColumns(
        {"segment_no": F.col("index") + 1, "elements": elements}
    ).drop("texts", "index", "text")
    return segments.withColumn("tag", F.get("elements", 0))


def _escape_regex(character: Column) -> Column:
    """Return a regex that matches the character literally."""
    return F.concat(F.lit(r"\x{"), F.hex(F.ascii(character)), F.lit("}"))


def _element(index: int) -> Column:
    return F.nullif(F.get("elements", index), F.lit(""))


def _parse_amount(index: int) -> Column:
    text = F.get("elements", index)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def _is_valid_segment(tag: str) -> Column:
    return (F.col("tag") == tag) & F.isnull("fault")


def _claim_rejection_reason() -> Column:
    is_invalid = (
        _parse_amount(3).isNull()
        | _parse_amount(4).isNull()
        | (_parse_amount(5).isNull() & _element(5).isNotNull())
    )
    return F.when(_element(1).isNull(), "missing_claim_id").when(
        is_invalid, "invalid_amount"
    )


def _cas_slots() -> Column:
    """Parse a CAS segment's adjustment slots: the (reason, amount, quantity) triplets after the group code."""
    slots = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.concat(_element(1), F.lit("-"), _element(3 * slot - 1)).alias(
                "carc_code"
            ),
            _parse_amount(3 * slot).alias("adjustment_amount"),
            F.coalesce(*map(_element, range(3 * slot - 1, 3 * slot + 2)))
            .isNotNull()
            .alias("is_filled"),
        )
        for slot in _CAS_SLOTS
    ]
    return F.array(*slots)

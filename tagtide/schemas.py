"""Schemas of the tables shared between jobs. Input schemas are always explicit, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

METRICS = ("score", "answers", "views")
TOTALS = ("total_views", "total_score", "total_answers")
AVERAGES = ("avg_views", "avg_score", "avg_answers")
POST_ATTRIBUTES = ("post_type", "creation_date", *METRICS, "tags_raw")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINES = _schema(line_no=LongType(), line=StringType())

POSTS = _schema(post_id=LongType(), **dict.fromkeys(POST_ATTRIBUTES, StringType()))

POST_UPDATES = _schema(
    update_id=LongType(),
    post_id=LongType(),
    changed_at=TimestampType(),
    deleted=BooleanType(),
    **dict.fromkeys(POST_ATTRIBUTES, StringType()),
)

TAG_EVENTS = _schema(
    tag=StringType(),
    year=IntegerType(),
    post_id=LongType(),
    **dict.fromkeys(METRICS, LongType()),
)

YEARLY_STATS = _schema(
    year=IntegerType(),
    tag=StringType(),
    count=LongType(),
    **dict.fromkeys(TOTALS, LongType()),
    **dict.fromkeys(AVERAGES, DoubleType()),
)

TOP_TAGS = _schema(
    year=IntegerType(),
    rank=IntegerType(),
    tag=StringType(),
    count=LongType(),
    **dict.fromkeys(TOTALS, LongType()),
)

COHORT_TAGS = _schema(cohort=StringType(), place=IntegerType(), tag=StringType())

TAG_SYNONYMS = _schema(
    synonym_id=LongType(),
    alias=StringType(),
    main_tag=StringType(),
    decided_on=DateType(),
)

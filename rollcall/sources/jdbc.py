"""Reading the attendance tables straight from the school application's SQL database.

The application keeps its tables under Indonesian names.  ``read_jdbc_table`` reads one
of them over JDBC - split into parallel range scans on the id column when bounds are
given - and renames and casts the columns to this package's schema, so every operator
runs unchanged on a live database copy.  ``rename_source_columns`` does the same for
tables already exported with the application's column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import SCHEMAS

# the application's table name and its column names, mapped to ours
SOURCE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "taps": ("absens", {"id": "tap_id", "uid": "uid", "device_id": "device_id", "waktu": "tap_ts"}),
    "cards": ("kartus", {"id": "card_id", "uid": "uid", "siswa_id": "student_id", "created_at": "created_at",
                         "updated_at": "updated_at"}),
    "students": ("siswas", {"id": "student_id", "nis": "nis", "nama": "name", "jenis_kelamin": "gender",
                            "tempat_lahir": "birth_place", "tanggal_lahir": "birth_date", "alamat": "address",
                            "nama_wali": "guardian", "no_hp": "phone", "status": "status", "kelas_id": "class_id",
                            "jurusan_id": "major_id", "created_at": "created_at", "updated_at": "updated_at"}),
    "classes": ("kelas", {"id": "class_id", "nama": "class_name"}),
    "majors": ("jurusans", {"id": "major_id", "nama": "major_name"}),
    "statuses": ("absensi_statuses", {"id": "status_id", "siswa_id": "student_id", "tanggal": "day",
                                      "status": "status", "keterangan": "note", "updated_by": "updated_by",
                                      "created_at": "created_at", "updated_at": "updated_at"}),
    "school_calendar": ("absensi_haris", {"id": "id", "tanggal": "day", "status": "status",
                                          "created_at": "created_at", "updated_at": "updated_at"}),
    "devices": ("devices", {"id": "id", "device_id": "device_id", "last_seen": "last_seen"}),
}


def rename_source_columns(df: DataFrame, name: str) -> DataFrame:
    """A frame with the application's column names, renamed and cast to our schema of ``name``."""
    _, mapping = SOURCE_TABLES[name]
    schema = SCHEMAS[name]
    ours = {v: k for k, v in mapping.items()}
    cols = []
    for field in schema.fields:
        src = ours.get(field.name)
        if src is not None and src in df.columns:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    lower_id: int | None = None, upper_id: int | None = None, partitions: int = 1) -> DataFrame:
    """One attendance table read over JDBC and mapped to our schema.

    With ``lower_id``/``upper_id`` the read is split into ``partitions`` range scans on
    the table's id column, which the database serves in parallel."""
    table, _ = SOURCE_TABLES[name]
    props = dict(properties or {})
    if lower_id is not None and upper_id is not None and partitions > 1:
        df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return rename_source_columns(df, name)

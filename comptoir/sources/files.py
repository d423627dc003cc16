"""File-system helpers and CSV export, through Hadoop's file-system API so that
the same code works on local disks and on shared cluster storage."""

from __future__ import annotations

import io
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (Spark's ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def count_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet files in the folders directly below ``path``."""
    fs, _ = _fs_path(spark, path)
    return len(fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*/*.parquet")) or [])


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Writes ``df`` as CSV with a header.  ``single_file`` gathers the rows into
    one file and is meant for bounded summaries only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("encoding", "UTF-8").csv(path))
    return df


# Raw source files --------------------------------------------------------------------------
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

BOM = "\ufeff"

# Raw header spellings mapped to landing column names.
HEADER_NAMES = {"Téléphone": "Telephone", "Catégorie": "Categorie", "Catégorie_Depense": "Categorie_Depense"}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch.upper()) - 64)
    return index - 1


def workbook_sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Rows of one sheet of an XLSX workbook as text (shared and inline strings,
    sparse cells); an absent sheet gives no rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        target = None
        for s in workbook.find("m:sheets", _NS).findall("m:sheet", _NS):
            if s.get("name") == sheet:
                target = targets[s.get(_REL_ID)]
        if target is None:
            return []
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out = []
        for _, row in ElementTree.iterparse(book.open(path)):
            if row.tag != f"{{{_NS['m']}}}row":
                continue
            values: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                values[_column_index(c.get("r"))] = value
            width = max(values) + 1 if values else 0
            out.append([values.get(i) for i in range(width)])
            row.clear()
        return out


def read_workbook_sheet(spark: SparkSession, paths: list[str], sheet: str, columns: list[str]) -> DataFrame:
    """One sheet of many workbooks as a text table with ``source_file``.

    Workbooks are not splittable, so each file is one task: the files are listed
    by the ``binaryFile`` source and parsed in parallel inside ``mapInPandas``.
    """
    schema = StructType([StructField("source_file", StringType())] + [StructField(c, StringType()) for c in columns])

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [HEADER_NAMES.get(h, h) if h else h for h in rows[0]]
                position = {h: i for i, h in enumerate(header)}
                data = {c: [r[position[c]] if c in position and position[c] < len(r) else None for r in rows[1:]]
                        for c in columns}
                yield pd.DataFrame({"source_file": [path] * (len(rows) - 1), **data}, columns=schema.names)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(parse, schema)


def read_text_table(spark: SparkSession, paths: list[str], columns: list[str], sep: str = ",") -> DataFrame:
    """Delimited text files with a header (CSV or the branch text file), every
    column read as text; a byte-order mark and accented headers are handled."""
    # Quoted values may hold line ends, so files are parsed whole (one task per file).
    # A bare empty field is a missing value and a quoted "" an empty text: the null
    # marker is set to NUL, which delivered text never contains.
    raw = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
           .option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("nullValue", "\u0000").option("emptyValue", "").csv(paths))
    renamed = raw
    for name in raw.columns:
        bare = name.lstrip(BOM)
        clean = HEADER_NAMES.get(bare, bare)
        if clean != name:
            renamed = renamed.withColumnRenamed(name, clean)
    return renamed.select(F.col("_metadata.file_path").alias("source_file"),
                          *[F.col(c).cast("string") if c in renamed.columns else F.lit(None).cast("string").alias(c)
                            for c in columns])

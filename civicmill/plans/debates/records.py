"""Decode, parse and flatten debate files into speeches without a shuffle."""

import codecs
import re
from functools import partial
from xml.etree.ElementTree import Element, ParseError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.markup import parse_xml
from civicmill.functions.names import split_speaker_name
from civicmill.functions.text import join_text_parts
from civicmill.operators.extraction import (
    describe_failure,
    parse_documents,
    quarantine_failures,
)
from civicmill.sources.tables import Inputs, read_table

SPEECH_KEY = ["path", "speech_no"]
SPEECH_FIELDS = ["pp", "lg", "mepid", "first_name", "last_name", "speaker_type", "text"]

# A file's charset is declared within its first bytes.
_DECLARATION_BYTES = 200
_DECLARED_CHARSET = re.compile(rb"""encoding=["']([^"']+)["']""")
# Attributes of a speech's ORATEUR element: group, language, member ID, 'First | Last' and role.
_SPEAKER_ATTRIBUTES = ("PP", "LG", "MEPID", "LIB", "SPEAKER_TYPE")
_FILE_FIELDS = """
    status string, charset string, damaged boolean,
    speeches array<struct<
        pp string, lg string, mepid string, lib string, speaker_type string, paragraphs array<string>
    >>
"""


def read_files(spark: SparkSession, data: Inputs, with_text: bool = True) -> DataFrame:
    """Read and decode the ``debate_files`` input table."""
    return decode_payloads(
        read_table(spark, data, "debate_files").select("path", "content"), with_text
    )


def read_speeches(
    spark: SparkSession, data: Inputs, with_text: bool = True
) -> DataFrame:
    """Read the ``debate_files`` input table and return one row per speech."""
    return extract_interventions(read_files(spark, data, with_text))


def decode_payloads(files: DataFrame, with_text: bool = True) -> DataFrame:
    """Parse each file into a row with its ``status``, ``charset``, ``damaged`` flag (lossy decoding) and ``speeches``.

    Only top-level ``.xml`` files are parsed; all others get the status 'ignored'. Spark cannot push
    column pruning into the parser, so pass ``with_text=False`` when the text is not needed.
    """
    wanted = F.col("path").endswith(".xml") & ~F.col("path").contains("/")
    passthrough_columns = [name for name in files.columns if name != "content"]
    parser = partial(_parse_debate_file, with_text=with_text)
    return parse_documents(
        files,
        passthrough_columns,
        [wanted, F.when(wanted, F.col("content"))],
        parser,
        _FILE_FIELDS,
    )


def extract_interventions(decoded: DataFrame) -> DataFrame:
    """Explode decoded files into one row per speech, with the agenda item and date taken from the file name."""
    file_columns = [name for name in ("path", "modified_at") if name in decoded.columns]
    speeches = decoded.select(
        *file_columns, F.posexplode("speeches").alias("place", "speech")
    )
    first_name, last_name = split_speaker_name(F.col("speech.lib"))
    flattened = speeches.select(
        *file_columns,
        (F.col("place") + 1).alias("speech_no"),
        "speech.pp",
        "speech.lg",
        "speech.mepid",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        "speech.speaker_type",
        join_text_parts("speech.paragraphs", strip_parts=True).alias("text"),
    )
    return filename_metadata(flattened)


def filename_metadata(df: DataFrame) -> DataFrame:
    """Add ``ep_agenda_item`` and the unvalidated ``debate_date`` from a name like 'CRE-9-2022-07-04-ITM-015_EN.xml'."""
    with_agenda_item = df.withColumn(
        "ep_agenda_item", F.expr("replace(replace(path, '.xml'), '_EN')")
    )
    parts = F.split("ep_agenda_item", "-")
    dotted_date = F.concat_ws(".", parts[4], parts[3], parts[2])
    return with_agenda_item.withColumn(
        "debate_date", F.when(F.size(parts) >= 5, dotted_date).otherwise("")
    )


def quarantine_skipped_files(decoded: DataFrame) -> DataFrame:
    """Return quarantine rows for unreadable, blank, undecodable and malformed files."""
    reason = F.when(~F.col("status").isin("ok", "ignored"), F.col("status"))
    return quarantine_failures(decoded, "debate_files", F.col("path"), reason)


def _parse_debate_file(wanted: bool, content: bytes | None, with_text: bool) -> dict:
    if not wanted:
        return {"status": "ignored"}
    if content is None:
        return {"status": "unreadable", "error": "the file could not be opened"}
    if not content or content.isspace():
        return {"status": "blank", "error": "the file holds nothing but white space"}
    charset_match = _DECLARED_CHARSET.search(content, 0, _DECLARATION_BYTES)
    charset = charset_match[1].decode("latin-1").lower() if charset_match else "utf-8"
    failure_status = "unknown_charset"
    try:
        text = content.removeprefix(codecs.BOM_UTF8).decode(charset, errors="replace")
        failure_status = "malformed"
        speeches = [
            _parse_speech(speech, with_text)
            for speech in parse_xml(text).iterfind(".//INTERVENTION")
        ]
    except (LookupError, ValueError, ParseError) as exc:
        return {
            "status": failure_status,
            "charset": charset,
            "error": describe_failure(exc),
        }
    return {
        "status": "ok",
        "charset": charset,
        "damaged": "\N{REPLACEMENT CHARACTER}" in text,
        "speeches": speeches,
    }


def _parse_speech(speech: Element, with_text: bool) -> tuple:
    speaker_attrs = getattr(speech.find("ORATEUR"), "attrib", {})
    paragraphs = (
        ["".join(paragraph.itertext()) for paragraph in speech.iter("PARA")]
        if with_text
        else None
    )
    return (*[speaker_attrs.get(name, "") for name in _SPEAKER_ATTRIBUTES], paragraphs)

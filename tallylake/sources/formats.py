"""File formats for table exports."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options shared by its reader and writer."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


# A single string column written as one line per row, e.g. for JSON Lines.
LINES = FileFormat("text", {"lineSep": "\n"})

# Standard CSV. By default Spark would trim fields, escape quotes with a backslash, write empty
# strings as two quotes and truncate timestamps to milliseconds.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
    },
)

"""Declarative log types: a name plus a map from output column to JSON path.

A `LogType` yields the explicit `from_json` schema of its payload and the
projection that flattens it, so a new type is declared, not coded. Parsing is
strict JSON (double-quoted strings, no NaN); a payload that does not start
with one JSON object, or whose declared parents are not objects, is malformed.
Leaves are read as text: a string gives its decoded text, an integer its digits,
a number with a fraction or exponent the text of its double-precision value
(1.50 gives '1.5', 1e3 '1000.0'), an object or array its compact JSON, a missing
member or null gives null.
Member names are case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}


@dataclass(frozen=True)
class LogType:
    """A log type: `columns` maps each output column to its path in the payload."""

    name: str
    columns: tuple[tuple[str, tuple[str, ...]], ...]

    @staticmethod
    def of(name: str, columns: dict[str, str | tuple[str, ...]]) -> "LogType":
        cols = tuple(
            (out, tuple(path.split(".")) if isinstance(path, str) else tuple(path))
            for out, path in columns.items()
        )
        return LogType(name, cols)

    @property
    def output_columns(self) -> list[str]:
        return [out for out, _ in self.columns]

    def schema(self) -> T.StructType:
        """Nested schema covering every declared path, plus the corrupt-record field."""
        tree: dict = {}
        for _, path in self.columns:
            node = tree
            for part in path[:-1]:
                node = node.setdefault(part, {})
                if node is None:
                    raise ValueError(f"{self.name}: {'.'.join(path)} is under a leaf")
            if path[-1] in node and node[path[-1]] is not None:
                raise ValueError(f"{self.name}: {'.'.join(path)} is also a parent")
            node[path[-1]] = None

        def build(node: dict) -> T.StructType:
            return T.StructType(
                [
                    T.StructField(k, T.StringType() if v is None else build(v), True)
                    for k, v in node.items()
                ]
            )

        s = build(tree)
        return s.add(T.StructField(CORRUPT_FIELD, T.StringType(), True))

    def parse(self, payload: Column | str) -> Column:
        """Parsed payload struct (null for blank text)."""
        p = F.col(payload) if isinstance(payload, str) else payload
        return F.from_json(p, self.schema(), JSON_OPTIONS)

    @staticmethod
    def is_wellformed(parsed: Column) -> Column:
        return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()

    def leaves(self, parsed: Column) -> list[Column]:
        """One text column per declared output column, named as declared."""
        out = []
        for name, path in self.columns:
            c = parsed
            for part in path:
                c = c[part]
            out.append(c.alias(name))
        return out


# Columns of an HTTP access log and their paths in the payload, in output order.
HTTP_ACCESS = LogType.of(
    "http_access",
    {
        "id": "id",
        "path": "request.path",
        "query": "request.query",
        "protocol": "request.protocol",
        "referer": "request.headers.Referer",
        "user-agent": "request.headers.User-Agent",
        "x-forwarded-for": "request.headers.X-Forwarded-For",
        "jsessionid": "request.headers.Cookie.JSESSIONID",
        "rememberme": "request.headers.Cookie.rememberMe",
        "status": "response.status",
        "duration": "response.duration",
        "size": "response.size",
        "content-type": "response.Content-Type",
    },
)

# Columns of a syslog record, all top-level members.
SYSLOG = LogType.of(
    "syslog",
    {"facility": "facility", "severity": "severity", "message": "message"},
)

# Columns of an API access log, all top-level members.
API_ACCESS = LogType.of(
    "api_access",
    {
        "endpoint": "endpoint",
        "method": "method",
        "status": "status",
        "latency_ms": "latency_ms",
        "client_id": "client_id",
        "bytes": "bytes",
    },
)

# Log types the archive job writes; any other decoded type is unrouted.
ARCHIVED_TYPES: tuple[LogType, ...] = (HTTP_ACCESS, SYSLOG)

"""Column expressions shared by the operators; all run inside the JVM."""

from socialrank.functions.ids import parse_long, profile_uri, uri_to_id
from socialrank.functions.text import ASCII_TERM, UNICODE_TERM, tokens

__all__ = ["ASCII_TERM", "UNICODE_TERM", "parse_long", "profile_uri", "tokens", "uri_to_id"]

"""Regex rules for secret detection."""

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches are secrets of one kind.

    A match whose capture ``group`` is shorter than ``min_length`` is discarded, but still consumes
    its input. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return an identifier that changes whenever the rule definition changes."""
        definition = repr((self.pattern, self.group, self.min_length)).encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:16]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer [\w.~+/=-]{20,}"),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    SecretRule(
        "vendor_key", r"(?=[gxsA])(?:gh[opsur]_|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"
    ),
)

"""HMAC-SHA256 request signatures as built-in Spark expressions.

HMAC (RFC 2104) is ``H((K ^ opad) || H((K ^ ipad) || message))``.  With the key
padded to the SHA-256 block size, both pads are constants, so the whole MAC is two
``sha2`` calls over ``concat`` and runs inside whole-stage code generation with no
Python worker.  The pads are derived from the key, so the key material appears in
query plans; deployments that treat the key as a real secret should keep plans out
of shared logs.
"""

from __future__ import annotations

import hashlib
import hmac as _hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64  # SHA-256 block size in bytes


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > BLOCK_SIZE:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_SIZE, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(body, secret: str | bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of a binary column under ``secret``."""
    key = secret.encode("utf-8") if isinstance(secret, str) else bytes(secret)
    if not key:
        raise ValueError("an empty signing key would accept forged requests")
    ipad, opad = _pads(key)
    body = F.col(body) if isinstance(body, str) else body
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), body), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def signature_matches(body, signature, secret: str | bytes) -> Column:
    """True exactly when ``signature`` equals the lower-case hex MAC of ``body``; NULL gives false."""
    sig = F.col(signature) if isinstance(signature, str) else signature
    return F.coalesce(sig == hmac_sha256_hex(body, secret), F.lit(False))


def signature_matches_batched(body, signature, secret: str | bytes):
    """The same check as ``signature_matches``, run in Arrow batches on Python workers with
    a constant-time comparison.  The key stays inside the task closure instead of the
    query plan, for deployments where the plan may be logged."""
    key = secret.encode("utf-8") if isinstance(secret, str) else bytes(secret)
    if not key:
        raise ValueError("an empty signing key would accept forged requests")

    @F.pandas_udf("boolean")
    def _check(bodies: pd.Series, signatures: pd.Series) -> pd.Series:
        out = []
        for b, s in zip(bodies, signatures):
            if s is None or b is None:
                out.append(False)
                continue
            want = _hmac.new(key, bytes(b), hashlib.sha256).hexdigest()
            out.append(_hmac.compare_digest(want.encode(), str(s).encode()))
        return pd.Series(out, dtype=bool)

    from rollcall.functions.shipping import ship_package_with_tasks

    ship_package_with_tasks()
    b = F.col(body) if isinstance(body, str) else body
    s = F.col(signature) if isinstance(signature, str) else signature
    return _check(b, s)

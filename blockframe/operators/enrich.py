"""Token and pool metadata from zero-argument view calls.

Keys are found with an anti-join against what is already stored, so a
contract is fetched once, ever, even when its calls failed.  Raw call results
``(address, function, result)`` are decoded with built-in byte functions:
an ABI string, a ``uint8`` or an address; anything malformed is NULL, and
each field fails on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blockframe.operators.graph import checkpointed
from blockframe.session import committed

# Four-byte selectors of the zero-argument view calls that are decoded.
SELECTORS = {
    "name": bytes.fromhex("06fdde03"),
    "symbol": bytes.fromhex("95d89b41"),
    "decimals": bytes.fromhex("313ce567"),
    "token0": bytes.fromhex("0dfe1681"),
    "token1": bytes.fromhex("d21220a7"),
}
ERC20_FUNCTIONS = ["name", "symbol", "decimals"]
ERC721_FUNCTIONS = ["name", "symbol"]
POOL_FUNCTIONS = ["token0", "token1"]

_WORD_32 = (32).to_bytes(32, "big")


def decode_string(result: Column) -> Column:
    """ABI-encoded ``string``: offset word 32, length word n, then n UTF-8 bytes."""
    n = F.conv(F.hex(F.substring(result, 57, 8)), 16, 10).cast("decimal(20,0)")
    well_formed = (
        (F.length(result) >= 64)
        & (F.substring(result, 1, 32) == F.lit(_WORD_32))
        & (F.substring(result, 33, 24) == F.lit(bytes(24)))
        & (n <= F.length(result) - 64)
    )
    body = F.substring(result, 65, F.when(well_formed, n.cast("int")).otherwise(F.lit(0)))
    return F.when(well_formed, F.try_validate_utf8(body.cast("string")))


def decode_uint8(result: Column) -> Column:
    """A 32-byte word below 256, as smallint."""
    ok = (F.length(result) == 32) & (F.substring(result, 1, 31) == F.lit(bytes(31)))
    return F.when(ok, F.conv(F.hex(F.substring(result, 32, 1)), 16, 10).cast("smallint"))


def decode_address(result: Column) -> Column:
    """Exactly 32 bytes whose first 12 are zero: the last 20 bytes."""
    ok = (F.length(result) == 32) & (F.substring(result, 1, 12) == F.lit(bytes(12)))
    return F.when(ok, F.substring(result, 13, 20))


def decode_call_results(calls: DataFrame) -> DataFrame:
    """One row per distinct call result with the decoded field that applies."""
    fn = F.col("function")
    res = F.col("result")
    return calls.distinct().select(
        "address", "function",
        F.when(fn.isin("name", "symbol"), decode_string(res)).alias("text_value"),
        F.when(fn == "decimals", decode_uint8(res)).alias("int_value"),
        F.when(fn.isin("token0", "token1"), decode_address(res)).alias("address_value"),
    )


def _decoded_by_address(calls: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Pivot decoded results to one row per address; the smallest decodable
    result wins when an address answered a function more than once."""
    decoded = decode_call_results(calls.where(F.col("function").isin(*fields)))
    value = {"text": "text_value", "int": "int_value", "address": "address_value"}
    return decoded.groupBy("address").agg(*[
        F.min(F.when(F.col("function") == f, F.col(value[kind]))).alias(f) for f, kind in fields.items()
    ])


def new_keys(seen: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    """Distinct ``key`` values of ``seen`` that have no stored row yet."""
    keys = seen.select(key).distinct()
    if stored is None:
        return keys
    return keys.join(stored.select(key), key, "left_anti")


def erc20_meta(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """name, symbol and decimals per new token; the row is written even when all fail."""
    dec = _decoded_by_address(calls, {"name": "text", "symbol": "text", "decimals": "int"})
    out = keys.join(dec.withColumnRenamed("address", "contract"), "contract", "left")
    return out.select("contract", "name", "symbol", "decimals")


def erc721_meta(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """name and symbol per new collection."""
    dec = _decoded_by_address(calls, {"name": "text", "symbol": "text"})
    out = keys.join(dec.withColumnRenamed("address", "contract"), "contract", "left")
    return out.select("contract", "name", "symbol")


def amm_v3_pools(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """token0 and token1 per new pool."""
    dec = _decoded_by_address(calls, {"token0": "address", "token1": "address"})
    out = keys.join(dec.withColumnRenamed("address", "pool"), "pool", "left")
    return out.select("pool", "token0", "token1")


# --- fetching call results from a node ------------------------------------


REVERTED = 3  # JSON-RPC error code of a reverted call


class JsonRpcTransport:
    """Zero-argument ``eth_call`` over JSON-RPC HTTP, one batch request per chunk.

    Picklable: it holds only the URL and timeouts.  A reverted call gives
    ``None``; any other error or a missing answer raises, so the task fails
    and is retried instead of storing an unknown result as final."""

    def __init__(self, url: str, timeout: float = 30.0, chunk: int = 100):
        self.url = url
        self.timeout = timeout
        self.chunk = chunk

    def call_many(self, requests: Sequence[tuple[bytes, bytes]]) -> list[bytes | None]:
        out = self.try_many(requests)
        for answer in out:
            if isinstance(answer, Exception):
                raise answer
        return out

    def try_many(self, requests: Sequence[tuple[bytes, bytes]]) -> list[bytes | None | Exception]:
        """As ``call_many``, but with an exception in the place of each missing answer."""
        import json
        import urllib.request

        out: list[bytes | None | Exception] = []
        for start in range(0, len(requests), self.chunk):
            part = requests[start:start + self.chunk]
            body = [
                {"jsonrpc": "2.0", "id": i, "method": "eth_call",
                 "params": [{"to": "0x" + addr.hex(), "data": "0x" + sel.hex()}, "latest"]}
                for i, (addr, sel) in enumerate(part)
            ]
            req = urllib.request.Request(self.url, data=json.dumps(body).encode(),
                                         headers={"Content-Type": "application/json"})
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    answers = {a.get("id"): a for a in json.loads(resp.read())}
            except (OSError, ValueError, AttributeError) as unreachable:
                out += [RuntimeError(f"node failed to answer: {unreachable}")] * len(part)
                continue
            for i in range(len(part)):
                answer = answers.get(i, {"error": {"message": "no answer"}})
                error = answer.get("error")
                if error is None:
                    out.append(bytes.fromhex(answer["result"][2:]))
                elif error.get("code") == REVERTED or "revert" in str(error.get("message")).lower():
                    out.append(None)
                else:
                    out.append(RuntimeError(f"node failed to answer a call: {error}"))
        return out


CALL_SCHEMA = "address binary, function string, result binary"


def fetch_contract_calls(keys: DataFrame, key: str, functions: Sequence[str], transport,
                         partitions: int | None = None) -> DataFrame:
    """Call each function on each key address, giving ``(address, function, result)``.

    Work is split over ``partitions`` tasks, which caps the concurrent load
    on the node; each task opens one client.  The result must be written
    out before use, since recomputing it repeats the calls."""
    fns = list(functions)
    selectors = {f: SELECTORS[f] for f in fns}
    addresses = keys.select(F.col(key).alias("address"))
    if partitions:
        addresses = addresses.repartition(partitions)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            reqs = [(bytes(a), selectors[f]) for a in pdf["address"] for f in fns]
            results = transport.call_many(reqs)
            yield pd.DataFrame({
                "address": [r[0] for r in reqs],
                "function": [f for _ in pdf["address"] for f in fns],
                "result": results,
            })

    return addresses.mapInPandas(run, CALL_SCHEMA)


def metadata_calls(erc20: DataFrame, erc721: DataFrame, v3_swaps: DataFrame) -> DataFrame:
    """The view calls (address, function) that describe all tokens, collections and pools seen, each once."""
    kinds = ((erc20, "contract", ERC20_FUNCTIONS), (erc721, "contract", ERC721_FUNCTIONS), (v3_swaps, "pool", POOL_FUNCTIONS))
    calls = [seen.select(F.col(key).alias("address")).distinct().select(
        "address", F.explode(F.array(*[F.lit(f) for f in functions])).alias("function")) for seen, key, functions in kinds]
    return reduce(DataFrame.unionByName, calls).distinct()


def stored_answers(spark: SparkSession, path: str) -> DataFrame:
    """All answers stored at ``path``; ``part`` numbers the chunk that brought each."""
    parts = committed(spark, path, "part")
    schema = f"{CALL_SCHEMA}, part int"
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*parts.values())


def store_answers(calls: DataFrame, path: str, transport, partitions: int = 16, chunk: int = 100_000) -> int:
    """Ask the node for every call (address, function) that has no answer at ``path`` yet, and store what it says.

    Calls go out in chunks of about ``chunk``, each stored once it is done, so a run that is
    stopped loses one chunk at most.  Calls that the node leaves unanswered don't keep the others
    from being stored; the run then ends with an error, and the next one asks for these alone.
    A reverted call is an answer, with a NULL result.  Returns the number of calls made."""
    spark = calls.sparkSession
    known = stored_answers(spark, path)
    pending = checkpointed(calls.select("address", "function").distinct().join(known, ["address", "function"], "left_anti"))
    asked, missing = pending.count(), 0
    chunks = -(-asked // chunk)
    first = max(committed(spark, path, "part"), default=-1) + 1

    def ask(batches):
        import pandas as pd

        for pdf in batches:
            requests = [(bytes(a), SELECTORS[f]) for a, f in zip(pdf["address"], pdf["function"], strict=True)]
            answers = transport.try_many(requests)
            failed = [isinstance(a, Exception) for a in answers]
            yield pdf.assign(result=pd.Series([None if f else a for a, f in zip(answers, failed, strict=True)], dtype=object, index=pdf.index),
                             missing=failed)

    for number in range(chunks):
        part = pending.where(F.pmod(F.xxhash64("address", "function"), F.lit(chunks)) == number)
        outcome, seen = part.repartition(partitions).mapInPandas(ask, f"{CALL_SCHEMA}, missing boolean"), Observation()
        (outcome.observe(seen, F.count_if("missing").alias("missing")).where(~F.col("missing")).drop("missing")
         .write.mode("overwrite").parquet(f"{path}/part={first + number}"))
        missing += seen.get["missing"]
    if missing:
        raise RuntimeError(f"the node left {missing} of {asked} calls unanswered; the others are stored")
    return asked

"""Pluggable labellers: the callables that turn one batch request into reply text.

A labeller is shipped to the executors inside a ``mapInPandas`` task, so it
must be picklable and must not hold open connections at construction time.
It receives a request dict with ``column_name``, ``column_hint``,
``raw_values``, ``prompt`` and ``repair`` and returns the completion text; the
reply is validated afterwards in the JVM like any stored reply.
"""

from __future__ import annotations

import json
import urllib.request
from typing import Protocol

from lumbung.functions.text import ITEM_SEPARATOR


class Labeller(Protocol):
    model_name: str

    def complete(self, request: dict) -> str:
        ...


def stand_in_label_list(value: str) -> list[str]:
    """Labels of the stand-in rule: per ' dan ' piece, its last word upper-cased ('' if none)."""
    return [(piece.split() or [""])[-1].upper() for piece in value.split(ITEM_SEPARATOR)]


class StandInLabeller:
    """Deterministic labeller for tests and dry runs; it makes no network call.

    It answers every request with a well-formed reply whose labels follow
    ``stand_in_label_list``, so the whole request, validation and join path
    runs exactly as with a live model.
    """

    def __init__(self, model_name: str = "stand-in"):
        self.model_name = model_name

    def complete(self, request: dict) -> str:
        column = request["column_name"]
        mappings = [{"raw_value": v, "labels": stand_in_label_list(v)} for v in request["raw_values"]]
        reply = {"column_description": f"Kategori {column}", "mappings": mappings}
        return json.dumps(reply, ensure_ascii=False)


class ChatCompletionLabeller:
    """A chat-completions endpoint at temperature 0 (OpenAI-compatible wire format).

    The API key is read from the environment variable named by ``api_key_env``
    on the executor, so it never enters a DataFrame, a plan or an error text.
    ``transport`` may replace the HTTP call (a callable taking url, headers and
    body bytes and returning the response bytes).
    """

    def __init__(
        self,
        model_name: str,
        base_url: str,
        api_key_env: str = "LABELLER_API_KEY",
        timeout_seconds: float = 120.0,
        transport=None,
    ):
        self.model_name = model_name
        self.base_url = base_url.rstrip("/")
        self.api_key_env = api_key_env
        self.timeout_seconds = timeout_seconds
        self.transport = transport

    def complete(self, request: dict) -> str:
        import os

        body = json.dumps(
            {
                "model": self.model_name,
                "temperature": 0,
                "messages": [
                    {"role": "system", "content": "You label procurement text values. Reply with JSON only."},
                    {"role": "user", "content": request["prompt"]},
                ],
            }
        ).encode("utf-8")
        headers = {"Content-Type": "application/json"}
        key = os.environ.get(self.api_key_env)
        if key:
            headers["Authorization"] = f"Bearer {key}"
        url = f"{self.base_url}/chat/completions"
        if self.transport is not None:
            raw = self.transport(url, headers, body)
        else:
            req = urllib.request.Request(url, data=body, headers=headers, method="POST")
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                raw = resp.read()
        content = json.loads(raw)["choices"][0]["message"]["content"]
        if not content or not content.strip():
            raise ValueError("the model returned an empty reply")
        return content


# Session settings that point the jobs at a chat-completions endpoint.
BASE_URL_SETTING = "spark.lumbung.labeller.baseUrl"
MODEL_SETTING = "spark.lumbung.labeller.model"
KEY_ENV_SETTING = "spark.lumbung.labeller.apiKeyEnv"


def labeller_from_settings(spark) -> ChatCompletionLabeller | StandInLabeller:
    """The labeller the session settings name: a chat-completions endpoint, else the stand-in.

    ``spark.lumbung.labeller.baseUrl`` and ``spark.lumbung.labeller.model``
    select the endpoint; ``spark.lumbung.labeller.apiKeyEnv`` names the
    environment variable holding the key on the executors.
    """
    base_url = spark.conf.get(BASE_URL_SETTING, None)
    if not base_url:
        return StandInLabeller()
    model = spark.conf.get(MODEL_SETTING, None)
    if not model:
        raise ValueError(f"{MODEL_SETTING} must name the model when {BASE_URL_SETTING} is set")
    return ChatCompletionLabeller(model, base_url, spark.conf.get(KEY_ENV_SETTING, "LABELLER_API_KEY"))

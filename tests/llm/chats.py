"""Pure-Python reference implementations of the conversation reports."""

import hashlib
import re
from collections import defaultdict

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (role, text) pairs by conversation, ordered by turn (nulls first), role and text."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_format_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    report = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        report.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return report


def reference_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def count_saved_words(node: tuple) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]) if node else []
        return (len(ids_by_prefix[node]) - 1) * len(words)

    return [
        (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(map(count_saved_words, get_subtree(node))),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, conv_ids in ids_by_prefix.items()
    ]

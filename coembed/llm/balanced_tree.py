"""An AVL tree that pops the smallest key at or above a lower bound in logarithmic time."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """A sorted collection of comparable keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert ``key``."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, bound: Any) -> Any | None:
        """Remove and return the smallest key >= ``bound``, or ``None`` if there is no such key."""
        self._root, key = _pop_at_least(self._root, bound)
        return key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a balanced node from ``key`` and two subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_at_least(node: _Node | None, bound: Any) -> tuple[_Node | None, Any | None]:
    if node is None:
        return None, None
    if node.key < bound:
        right, popped_key = _pop_at_least(node.right, bound)
        return _rebalance(node.left, node.key, right), popped_key
    left, popped_key = _pop_at_least(node.left, bound)
    if popped_key is not None:
        return _rebalance(left, node.key, node.right), popped_key
    right, successor = _pop_at_least(node.right, bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key

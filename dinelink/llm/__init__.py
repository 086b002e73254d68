"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from dinelink.session import register_module_by_value

register_module_by_value(__name__)

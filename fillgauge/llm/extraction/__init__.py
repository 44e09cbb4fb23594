"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from fillgauge.llm.extraction.extractor import Extractor, extract, train
from fillgauge.llm.extraction.layouts import practice_pages

__all__ = ["Extractor", "extract", "practice_pages", "train"]

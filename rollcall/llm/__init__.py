"""Operators that turn crawled text into training data: scoring, filtering, de-duplication, mixing and packing."""

"""Approximate maximum inner product search using 2-stable projections, kd-trees and a chi-square stopping test."""

from sitemerge.llm.neighbours.search import nearest_neighbours

__all__ = ["nearest_neighbours"]

"""Operators for online retail invoice lines: cleaning, ABC/XYZ analysis, basket analysis and delisting advice."""

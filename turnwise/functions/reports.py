"""Formatting for evaluation reports and trial tables."""

# Formatted by Spark or Python with the clip count, three percentages and the raw loss.
EVALUATION_REPORT_TEMPLATE = """# Evaluation

| Measure | Value |
| --- | ---: |
| Clips | %d |
| Accuracy | %.2f %% |
| Precision | %.2f %% |
| Recall | %.2f %% |
| Loss | %s |
"""


def format_decimal(value: str) -> str:
    """Format with one to three decimal places and no scientific notation, e.g. 0.94, 0.007, 1.0."""
    return f"regexp_replace(format_string('%.3f', {value}), '0{{1,2}}$', '')"


def format_integer(value: str) -> str:
    """Round half to even and format without a decimal point."""
    return f"format_string('%.0f', rint({value}))"


def format_mean_std(mean: str, std: str) -> str:
    """Join a formatted mean and standard deviation with a plus-minus sign."""
    return f"concat({mean}, ' ± ', {std})"

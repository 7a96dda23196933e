"""The three standard reports, plus related rankings and published views."""

"""Building blocks that know nothing of electricity, and stay balanced when one key is hot."""

"""Building blocks for scalable query plans: size checks, row numbering and fan-out."""

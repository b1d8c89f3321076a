"""Scanner log analysis: picks, bin-to-bin moves and stock loss tracing."""

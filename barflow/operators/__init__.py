"""DataFrame -> DataFrame operators over bars, trades and messages."""

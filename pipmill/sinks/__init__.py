"""Result storage and wide-format exports."""

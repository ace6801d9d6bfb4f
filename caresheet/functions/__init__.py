"""``Column -> Column`` building blocks: window dates, casts, text rules, labels, cells."""

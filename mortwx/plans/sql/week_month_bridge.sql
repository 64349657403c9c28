SELECT year, week, month FROM bridge

SELECT Year_, Quarter_, trips FROM quarter_ranks WHERE ranking = 1

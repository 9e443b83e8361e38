SELECT kunnr, name1, erdat, loevm, count(kunnr) OVER (PARTITION BY kunnr) AS copies
FROM kna1_customer
QUALIFY copies > 1
